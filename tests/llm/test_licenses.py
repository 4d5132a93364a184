import hashlib
import textwrap
from importlib.resources import files

import pytest

from stocklight.llm.license_texts import ALL_RIGHTS_RESERVED, APACHE_HEADER, MIT
from stocklight.llm.licenses import read_licenses, scan_licenses
from stocklight.llm.queries import license_scan
from tests.llm.corpus import documents, generate_text, read_table_as_dict

# The copyright holders in these texts are fictitious.
LICENSE_TEXTS = {
    "plain": MIT,
    "titled": f"The MIT License (MIT)\n\n{MIT}",
    "owned": f"\r\nCopyright (c) 2019 Ada Example\r\nAll rights reserved.\r\n\r\n{MIT}\n",
    "comment": "/*\n * © Example Ltd\n"
    + textwrap.indent(textwrap.fill(MIT.upper(), 30), " * ")
    + "\n */",
    "british": APACHE_HEADER.replace("License", "Licence")
    .replace("http:", "https:")
    .replace(" and ", " & "),
    "added clause": MIT.replace(
        "portions of the\nSoftware.",
        "portions of the Software, and used only for good.",
    ),
    "mention": "It was once released under the MIT License, but no longer is.",
    "notices": "Intro.\nReleased under the MIT License.\n\n \nLicensed under\nCC BY-NC 4.0!\n\nAll rights reserved.",
    "long": generate_text(1, 200_000)
    + "\nThis work is licensed under the GNU General Public License, version 3.",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [*enumerate(LICENSE_TEXTS.values()), (0, MIT), (None, MIT)]
    scanned_rows = scan_licenses(documents(spark, rows)).collect()
    assert len(scanned_rows) == len(LICENSE_TEXTS) + 1
    return {dict(enumerate(LICENSE_TEXTS)).get(row.doc_id): row for row in scanned_rows}


def test_digest_ignores_case_wrapping_punctuation_and_copyright_lines(found):
    assert {
        (found[name].digest, found[name].license)
        for name in ("plain", "owned", "comment", None)
    } == {
        (
            hashlib.sha256(
                "".join(filter(str.isalnum, MIT.lower())).encode()
            ).hexdigest(),
            "MIT",
        )
    }
    assert found["titled"].licenses == found["owned"].licenses == ["MIT"]


def test_equivalent_spellings_match(found):
    assert found["british"].license == "Apache-2.0"


def test_only_entire_texts_match(found):
    assert found["added clause"].licenses == found["mention"].licenses == []


def test_notices_match_whole_lines_and_paragraphs(found):
    assert found["notices"].license is None
    assert found["notices"].matches == [
        ("line", 2, "MIT"),
        ("line", 8, ALL_RIGHTS_RESERVED),
        ("paragraph", 2, "CC-BY-NC-4.0"),
    ]
    assert found["long"].licenses == ["GPL-3.0-only"]


def test_null_and_empty_texts_hash_as_empty_string(found):
    assert (
        found["null"][1:]
        == found["empty"][1:]
        == (hashlib.sha256(b"").hexdigest(), None, [], [])
    )


def test_custom_catalog_loads_from_files_and_breaks_ties_by_name(spark, tmp_path):
    for name, text in {
        "Zeta-1.0": "Use it freely.",
        "Alpha-1.0": "USE IT, freely",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog = read_licenses(spark, str(tmp_path))
    scanned_df = scan_licenses(
        documents(spark, [(1, "use it\nfreely"), (2, "")]), catalog
    )
    assert dict(scanned_df.select("doc_id", "license").collect()) == {
        1: "Alpha-1.0",
        2: None,
    }
    assert scan_licenses(documents(spark, []), catalog).collect() == []


def test_detects_full_text_of_long_licenses(spark):
    gnu_licenses = [
        f"{name}-only" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")
    ]
    cases = []
    for name in ["Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-3.0", *gnu_licenses]:
        text = (files("stocklight.llm") / "license_files" / f"{name}.txt").read_text(
            encoding="utf-8"
        )
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        reformatted = textwrap.indent(
            text.upper().replace(" LICENSE", " LICENCE"), "# "
        )
        cases += [
            (variant, name)
            for variant in (text, reformatted, terms, terms + end_marker)
        ]
        # The added clause is fictitious.
        cases.append((f"{terms}\nIt may be used only on Sundays.\n{end_marker}", None))
    scanned_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert dict(scanned_df.select("doc_id", "license").collect()) == {
        doc_id: name for doc_id, (_, name) in enumerate(cases)
    }


def test_license_dir_extends_built_in_catalog(spark, tmp_path):
    (tmp_path / "own").mkdir()
    # This license is fictitious.
    (tmp_path / "own" / "Alpha-1.0.txt").write_text("Use it freely.")
    documents(spark, [(1, "use it\nfreely"), (2, MIT)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned_df = license_scan(spark, str(tmp_path), license_dir=str(tmp_path / "own"))
    assert dict(scanned_df.select("doc_id", "license").collect()) == {
        1: "Alpha-1.0",
        2: "MIT",
    }


def test_license_scan_finds_all_notices_without_python_udfs(spark, extract):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    texts = read_table_as_dict(extract, "documents", "doc_id", "text")
    scanned_df = license_scan(spark, extract)
    expected = {
        doc_id: sorted(
            {
                license_by_notice[line]
                for line in text.split("\n")
                if line in license_by_notice
            }
        )
        for doc_id, text in texts.items()
    }
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == expected
    assert not any(
        keyword in scanned_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "RDD")
    )

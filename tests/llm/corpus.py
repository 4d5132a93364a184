"""Synthetic texts and vectors, plus brute-force reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi ren tas vu no el shi dor an pe".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "digest node count size bucket score key block epoch weight part shard rank list fold _salt".split()


def generate_text(seed, num_words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words with new random words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(
        {
            name: lit("other")
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>, label int")


def read_table_as_dict(data_dir, table_name, key_column, value_column):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))


def to_multiset(rows):
    return Counter(map(tuple, rows))


def components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def get_shingles(text, shingle_size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def cluster_texts_brute_force(texts, shingle_size, threshold_pct=80):
    """Cluster ``texts``, a mapping of id to text, by all-pairs Jaccard similarity of their shingles."""
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for left_id, left in shingle_sets.items()
        for right_id, right in shingle_sets.items()
        if left_id < right_id
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return components(shingle_sets, edges)


def generate_unit_vectors(seed, count, dimensions):
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

"""The corpus queries as commands: ``python -m stocklight.llm --help``."""

from stocklight.cli import run_command
from stocklight.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.license_scan,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.text_duplicates,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.byte_bpe_round_trip,
    queries.token_files,
)

if __name__ == "__main__":
    run_command(
        COMMANDS, "python -m stocklight.llm", "Preparing text corpora on PySpark."
    )

"""Temperature-based mixing of data sources under a token budget, in pure Spark SQL.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``: 1 keeps the natural distribution, and 0
weights all sources uniformly. Each source is then read in epochs. Its documents are hashed into blocks, the block order
is permuted every epoch, and sampling stops when the source's token budget is exhausted.

That cutoff is a single number per source. Together with a document's id it determines how many times the document is
sampled, so texts are never joined to a list of selected ids, and sampling is deterministic across task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    nullif,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocklight.llm.skew import broadcast_or_salted_join
from stocklight.operators.running import running_sum
from stocklight.storage import materialize

BLOCK_DOCUMENTS = 1_024

# Each pass over the source totals evaluates all midpoints of six bisection steps at once.
_MIDPOINTS = 2**6
_BISECTION_PASSES = 4
_FRACTIONS = 2**30


@dataclass(frozen=True)
class Mixture:
    """Sampling plan. ``sources`` holds the ``tokens``, ``weight``, ``budget`` and ``read`` cutoff per ``source``."""

    exponent: float
    sources: DataFrame
    seed: int

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return one row per sample: ``document`` struct, ``epoch``, ``block``, source ``weight`` and ``position``.

        Positions range from 0 to 1 within each source, so any slice in position order approximates the target weights.
        """
        keyed = documents.select(
            struct("*").alias("document"), "doc_id", struct("source").alias("key")
        )
        with_plan = broadcast_or_salted_join(
            keyed, self.sources.filter(col("read").isNotNull()), "key", "doc_id"
        )
        epochs = with_plan.withColumn(
            "epoch", explode(sequence(lit(0).cast("bigint"), floor("read")))
        )
        sampled = _with_epoch_position(epochs, self.seed).filter("progress <= read")
        return sampled.selectExpr(
            "document", "epoch", "block", "weight", "progress / read AS position"
        )

    def mixed(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents in training order with all columns. A document appears once per sample."""
        return (
            self.draw(documents)
            .orderBy("position", "document.doc_id")
            .select("document.*")
        )


def count_words(documents: DataFrame) -> DataFrame:
    """Count the words in each full text and materialize the result as ``doc_id``, ``source`` and ``n_tokens``."""
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0))
    return materialize(
        documents.select(
            "doc_id", "source", word_count.cast("bigint").alias("n_tokens")
        )
    )


def plan_mixture(
    token_counts: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float | None = None,
    budget: int | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` tokens from ``token_counts`` (``doc_id``, ``source``, ``n_tokens``).

    Weights are flattened until their entropy reaches ``target_entropy`` times that of uniform weights, or until a
    source would exceed ``max_epochs``, whichever comes first. They are never sharpened. ``budget`` defaults to the
    corpus size, and a budget above ``max_epochs`` times that size raises ``ValueError``. Each source meets its budget
    to within half a document.

    A null source is treated as a regular source. Null counts are treated as 0, and sources without tokens are never
    sampled. Rows with the same source and id are all counted and are sampled together. Extra columns are ignored, and
    empty input returns an empty plan.
    """
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    keyed = token_counts.select(
        "doc_id", struct("source").alias("key"), n_tokens.alias("n_tokens")
    )
    totals = keyed.groupBy("key").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("count")
    )
    totals = materialize(totals.filter("tokens > 0"))
    corpus_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = corpus_tokens if budget is None else budget
    if budget < 0 or (
        corpus_tokens and max_epochs is not None and budget > max_epochs * corpus_tokens
    ):
        raise ValueError(
            f"A budget of {budget} tokens cannot be drawn from {corpus_tokens} in {max_epochs} epochs."
        )

    exponent, normalizer = (
        _bisect_exponent(totals, budget, target_entropy, max_epochs)
        if corpus_tokens
        else (1.0, 1.0)
    )
    weight = F.pow("tokens", exponent) / normalizer
    log2_blocks = greatest(ceil(log2(col("count") / block_documents)), lit(0))
    num_blocks = F.pow(2, log2_blocks).cast("bigint")
    sources = totals.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
            "blocks": num_blocks,
        }
    )
    with_cutoffs = sources.join(
        _find_progress_cutoffs(keyed, sources, seed), "key", "left"
    )
    full_epochs = nullif(expr("budget div tokens"), lit(0))
    plan = with_cutoffs.withColumns(
        {"source": col("key.source"), "read": coalesce("progress", full_epochs)}
    )
    return Mixture(exponent, materialize(plan.drop("progress")), seed)


def _bisect_exponent(
    totals: DataFrame,
    budget: int,
    target_entropy: float | None,
    max_epochs: float | None,
) -> tuple[float, float]:
    """Return the smallest exponent satisfying both limits (1 if none does) and the weights' normalizing constant.

    Bisection works because entropy and the smallest source's epoch count both decrease as the exponent increases.
    """
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        steps = totals.withColumn("step", explode(sequence(lit(0), lit(_MIDPOINTS))))
        candidates = steps.withColumn(
            "exponent", low + (high - low) / _MIDPOINTS * col("step")
        )
        raw_weight = F.pow("tokens", "exponent")
        normalizer = F.sum(raw_weight)
        is_feasible = lit(True)
        if target_entropy is not None:
            entropy = log(normalizer) - F.sum(raw_weight * log(raw_weight)) / normalizer
            is_feasible &= entropy <= target_entropy * log(count("*")) + 1e-12
        if max_epochs is not None:
            is_feasible &= (
                budget * F.max(raw_weight / col("tokens")) / normalizer <= max_epochs
            )
        rows = sorted(
            candidates.groupBy("exponent")
            .agg(normalizer.alias("scale"), is_feasible.alias("within"))
            .collect()
        )
        first_feasible = next(
            (index for index, row in enumerate(rows) if row.within), None
        )
        best = rows[-1 if first_feasible is None else first_feasible]
        if not first_feasible:
            break
        low = rows[first_feasible - 1].exponent
        high = best.exponent
    return best.exponent, best.scale


def _find_progress_cutoffs(
    keyed: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return, per source, the ``progress`` of the last document whose midpoint fits the partial epoch's budget.

    Tokens are aggregated per block first, so only the documents in the block that exhausts the budget are sorted.
    """
    partial_epochs = sources.selectExpr(
        "key",
        "count",
        "blocks",
        "budget div tokens AS epoch",
        "budget % tokens AS left",
    )
    positioned = _with_epoch_position(
        broadcast_or_salted_join(
            keyed, partial_epochs.filter("left > 0"), "key", "doc_id"
        ),
        seed,
    )
    blocks = positioned.groupBy("key", "left", "turn").agg(
        F.sum("n_tokens").alias("size"), count("*").alias("count")
    )
    running_totals = running_sum(blocks, ["key"], ["turn"], "size", "through")
    cutoff_blocks = running_totals.filter("through - size < left AND left <= through")
    block_key = struct("key", "turn").alias("block_key")
    block_budgets = cutoff_blocks.select(
        block_key, "count", expr("left - through + size AS room")
    )

    block_start = (col("epoch") + col("turn") / col("blocks")).alias("block_start")
    cutoff_rows = broadcast_or_salted_join(
        positioned.select("*", block_key, block_start),
        block_budgets,
        "block_key",
        "doc_id",
    )
    documents = cutoff_rows.groupBy("key", "room", "block_start", "progress").agg(
        F.sum("n_tokens").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("progress"))
        - col("size") / 2
    )
    cutoff = when(midpoint <= col("room"), col("progress")).otherwise(
        col("block_start")
    )
    return (
        documents.withColumn("reached", cutoff)
        .groupBy("key")
        .agg(F.max("reached").alias("progress"))
    )


def _with_epoch_position(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``block``, the block's order in the ``epoch`` (``turn``), and the row's ``progress`` in epochs.

    The number of blocks is a power of two, so an affine map with an odd stride permutes them.
    """

    def seeded_hash(salt: str, modulus: Column | int, *columns: str) -> Column:
        return pmod(xxhash64(lit(f"{salt} {seed}"), "key", *columns), modulus)

    num_blocks = col("blocks")
    stride = 2 * seeded_hash("stride", num_blocks, "epoch") + 1
    shift = seeded_hash("shift", num_blocks, "epoch")
    offset_in_block = (
        seeded_hash("order", _FRACTIONS, "epoch", "doc_id") + 0.5
    ) / _FRACTIONS
    return (
        df.withColumn("block", seeded_hash("block", num_blocks, "doc_id"))
        .withColumn("turn", (col("block") * stride + shift) % num_blocks)
        .withColumn(
            "progress", col("epoch") + (col("turn") + offset_in_block) / num_blocks
        )
    )

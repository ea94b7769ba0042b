"""Documents that hold passages of a benchmark, found even if some words were replaced.

Spaced seeds are fixed masks over consecutive tokens: a seed hashes only the tokens under its mask and
ignores the others. The two masks of ``MASKS`` are chosen so that a window of ``WINDOW`` tokens with any two
replaced still has a seed in common with the original. Seeds of both sides are joined; around each
hit the tokens are compared place by place, and a window with at least ``min_share`` equal tokens is a leak.

Items shorter than such a window have masks of their own: if k of their n tokens may be replaced, one of k + 1 equal
parts of the item is whole, so masks of n / (k + 1) tokens in a row find it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import table_path

WINDOW = 13
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: A run of letters and digits; in scripts written without spaces each letter is a token.
#: These are Thai, Lao, Burmese, Khmer, kana and Chinese characters; ranges are much faster to test than names of scripts.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+|[\p{{L}}\p{{N}}&&[{_UNSPACED}]]"
#: Seed tables up to this many rows (about 24 bytes each) are sent to every executor.
BROADCAST_SEEDS = 1_000_000


def _hashed_tokens(text: str) -> Column:
    """Hashes of the lower-cased tokens."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def _seeds(rows: DataFrame, masks: Sequence[tuple[int, ...]], *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``seed`` for every place and mask, from rows with ``tokens``."""
    placed = rows.where(F.size("tokens") > 0).select(*keys, "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - 1)).alias("at"))
    seeds = [
        F.when(F.col("at") + mask[-1] < F.size("tokens"), F.xxhash64(F.lit(str(mask)), *[F.get("tokens", F.col("at") + k) for k in mask]))
        for mask in masks
    ]
    return placed.select(*keys, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def _best_window(tokens: Column, item: Column, shift: Column) -> Column:
    """Most equal tokens in a window of the item laid over the document at ``shift``."""
    equal = F.transform(item, lambda t, i: F.coalesce((F.get(tokens, i + shift) == t).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(0), F.greatest(F.size(item) - WINDOW, F.lit(0)))

    def total(start: Column, flags: Column) -> Column:
        return F.aggregate(F.slice(flags, start + 1, WINDOW), F.lit(0), lambda a, x: a + x)

    return F.transform(F.array(equal), lambda flags: F.array_max(F.transform(starts, lambda s: total(s, flags))))[0]


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_equal`` for each document that holds a passage of a benchmark item.

    ``documents`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``. ``n_equal`` is the number of equal
    tokens in the best window of ``WINDOW`` tokens (the whole item if that is shorter). Short items count as well, if
    need be of one token; leave those out of ``benchmark`` that say nothing. Null and empty texts find nothing. Documents without a leak have no row.
    Rows that share a ``doc_id`` count as one document, and so do items. Other columns are ignored.
    """
    items = benchmark.select("item_id", _hashed_tokens("text").alias("tokens")).where("tokens IS NOT NULL")
    # Tokens in a row that a short item shares with any copy; there are at most WINDOW different numbers.
    size = F.size("tokens")
    run = F.when((size > 0) & (size < WINDOW), F.floor(size / (size - F.ceil(min_share * size - 1e-9) + 1)).cast("int"))
    runs = [r.run for r in items.select(run.alias("run")).where("run IS NOT NULL").distinct().collect()]
    masks = [*MASKS, *(tuple(range(n)) for n in sorted(runs))]
    seeds = _seeds(items.where(size >= WINDOW), MASKS, "item_id")
    for n in runs:
        seeds = seeds.unionByName(_seeds(items.where(run == n), [tuple(range(n))], "item_id"))
    seeds = seeds.select("seed", "item_id", F.col("at").alias("item_at"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    hits = _seeds(texts.select("doc_id", _hashed_tokens("text").alias("tokens")), masks, "doc_id").join(seeds, "seed")
    hits = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    near = texts.join(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("hits")), "doc_id")
    near = near.select("doc_id", _hashed_tokens("text").alias("tokens"), "hits")
    compared = near.select("doc_id", "tokens", F.inline("hits")).join(items.withColumnRenamed("tokens", "item"), "item_id")
    equal = _best_window(F.col("tokens"), F.col("item"), F.col("shift"))
    return (
        compared.select("doc_id", "item_id", equal.cast("bigint").alias("n_equal"), F.least(F.size("item"), F.lit(WINDOW)).alias("_of"))
        .where(F.col("n_equal") >= min_share * F.col("_of"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_equal").alias("n_equal"))
    )


def leaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with benchmark passages, and the items these come from."""
    tables = [spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")]
    return find_leaks(*tables)

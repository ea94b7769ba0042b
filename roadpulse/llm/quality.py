"""Quality rules for documents: figures of each text, and lines that a source repeats everywhere.

Lines are normalised and hashed, and the distinct texts that hold a line are counted for each source. A line
that more than ``max_texts`` texts and ``max_share`` of the source's texts hold is boilerplate: it is removed
from all documents but the first one that holds it, so nothing vanishes from the corpus. A document that
loses more than ``max_lost`` of its words in this way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import table_path

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """The words of a text: runs of anything but the space and the controls from tab to carriage return."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column) -> Column:
    """Number of words in three-word windows that are found twice or more in ``tokens``.

    Sorting numbers made of a window's hash (high bits) and its place (low bits, as many as the text needs)
    puts equal windows side by side, so the cost is that of one sort. A very long text leaves few bits for the hash,
    so the windows found are compared once more by another hash.
    """

    def covered(found: Column) -> Column:
        # Each place adds three words, less those that the next place covers too.
        return F.aggregate(
            F.array_sort(found),
            F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).cast("bigint").alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )

    def places(keys: Column, bits: Column) -> Column:
        def twice(key: Column, i: Column) -> Column:
            own = F.call_function("shiftright", key, bits)
            before = F.call_function("shiftright", F.get(keys, i - 1), bits)
            after = F.call_function("shiftright", F.get(keys, i + 1), bits)
            return F.coalesce(own == before, F.lit(False)) | F.coalesce(own == after, F.lit(False))

        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return F.transform(F.filter(keys, twice), lambda k: k.bitwiseAND(low))

    def keys(at: Column, h: Column, bits: Column, seed: int) -> Column:
        def key(i: Column) -> Column:
            window = F.xxhash64(F.lit(seed), *[F.get(h, i.cast("int") + k) for k in range(3)])
            return F.call_function("shiftleft", window, bits) + i

        return F.sort_array(F.transform(at, key))

    def counted(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + F.lit(1.0))).cast("int")
        everywhere = F.sequence(F.lit(0).cast("bigint"), F.size(w).cast("bigint") - 3)

        def of_hashes(h: Column) -> Column:
            found = _bound(keys(everywhere, h, bits, 1), lambda k: places(k, bits))
            return _bound(_bound(found, lambda at: keys(at, h, bits, 2)), lambda k: covered(places(k, bits)))

        return _bound(F.transform(w, lambda x: F.xxhash64(x)), of_hashes)

    return F.when(F.size(tokens) > 3, _bound(tokens, counted)).otherwise(F.lit(0).cast("bigint"))


def text_figures(documents: DataFrame) -> DataFrame:
    """``documents`` plus the figures of each ``text`` and ``base_failed``; null texts count 0."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def of_words(w: Column) -> Column:
        def of_repeats(repeats: Column) -> Column:
            return F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                repeats.alias("n_repeat_words"),
                # Decided in here, so that a filter on it does not compute the figures again.
                ((F.size(w) < 50) | (100 * repeats > 50 * F.size(w))).alias("base_failed"),
            )

        return _bound(repeated_words(w), of_repeats)

    figures = _bound(words(text), of_words)
    n_dup_lines = _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return documents.withColumn("_figures", figures).withColumns(
        {
            "n_words": F.col("_figures.n_words"),
            "word_chars": F.col("_figures.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": n_dup_lines.cast("bigint"),
            "n_repeat_words": F.col("_figures.n_repeat_words"),
            "base_failed": F.col("_figures.base_failed"),
        }
    ).drop("_figures")


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, with white space and digits as one space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\s\d]+", " "))))


def boilerplate(documents: DataFrame, max_texts: int = 20, max_share: float = 0.02) -> DataFrame:
    """Lines that each text loses as boilerplate: ``_source``, ``_text`` (its hash) and ``_lines`` (their hashes).

    Needs ``doc_id``, ``source`` and ``text``. Exact copies are one text. A null source is a source like any other.
    """
    texts = documents.where("text IS NOT NULL").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("_source"), F.xxhash64("text").alias("_text"), "text"
    )
    first = texts.groupBy("_source", "_text").agg(F.min("doc_id").alias("_doc"))
    sizes = first.groupBy("_source").agg(F.count("*").alias("_texts"))
    lines = (
        texts.select("doc_id", "_source", "_text", F.explode(F.array_distinct(F.split("text", "\n"))).alias("_line"))
        .where(F.col("_line").rlike(WORD))
        .select("doc_id", "_source", "_text", _line_hash(F.col("_line")).alias("_hash"))
    )
    # Few lines are in many rows; only theirs are counted by distinct text.
    often = lines.groupBy("_source", "_hash").agg(F.count("*").alias("_rows")).where(F.col("_rows") > max_texts).drop("_rows")
    held = lines.join(often, ["_source", "_hash"]).groupBy("_source", "_hash", "_text").agg(F.min("doc_id").alias("_doc"))
    counts = held.groupBy("_source", "_hash").agg(F.count("*").alias("_held"), F.min("_doc").alias("_first"))
    common = counts.join(sizes, "_source").where((F.col("_held") > max_texts) & (F.col("_held") > max_share * F.col("_texts")))
    lost = held.join(common.select("_source", "_hash", "_first"), ["_source", "_hash"]).where("_doc > _first")
    return lost.groupBy("_source", "_text").agg(F.collect_list("_hash").alias("_lines"))


def judge_documents(documents: DataFrame, max_lost: float = 0.7, **limits: float) -> DataFrame:
    """``documents`` (``doc_id``, ``source``, ``text``) with figures, ``clean_text``, ``lost_words`` and ``kept``.

    ``clean_text`` is the text without its boilerplate lines, and ``lost_words`` the number of words in these.
    ``kept`` is false if the text itself fails (under 50 words, or over half of its words in repeated
    windows) or if boilerplate takes more than ``max_lost`` of its words. Null texts have no words and fail. Input
    columns named like the added ones are replaced; ``limits`` are those of ``boilerplate``.
    """
    lost = boilerplate(documents, **limits)
    keyed = text_figures(documents).withColumns({"_source": F.coalesce("source", F.lit("")), "_text": F.xxhash64("text")})
    columns = [c for c in keyed.columns if c not in ("_source", "_text", "clean_text", "lost_words", "kept")]
    stays = F.filter(F.split("text", "\n"), lambda x: ~x.rlike(WORD) | ~F.array_contains("_lines", _line_hash(x)))
    clean = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    joined = keyed.join(lost, ["_source", "_text"], "left").withColumn("clean_text", clean)
    left = F.when(F.col("_lines").isNull(), F.col("n_words")).otherwise(F.regexp_count("clean_text", F.lit(WORD)))
    joined = joined.withColumn("lost_words", F.col("n_words") - left)
    kept = ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words"))
    return joined.select(*columns, "clean_text", "lost_words", kept.alias("kept"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures, verdict and text without boilerplate of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return judge_documents(documents).drop("source", "text")

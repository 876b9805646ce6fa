"""Detect and remove benchmark contamination in training documents, using only built-in functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. A window is a word n-gram of a benchmark item; an item shorter than n is one window.
Window hashes use a broadcast join if their measured size is small, and a shuffle join otherwise.
Each document's windows probe those hashes, and a hit counts only if the words also match.
Adjacent windows share a shorter n-gram, their anchor, and are skipped if no item contains it.

A null text has no words, on either side. An item with a null id still marks words but is not
listed, and duplicate item ids are listed once. Matches depend only on the text, so document ids may
be null or duplicated and identical texts get the same results. An empty benchmark matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import ascii_lower, digest, unused_column_name, null_to_empty
from ordermill.operators.joins import broadcast_if_small
from ordermill.scratch import materialize

# ASCII alphanumerics and all non-ASCII characters. Java tests a character class's parts in order,
# so listing word characters usually short-circuits; a negated separator list would test every part.
_WORD_CHAR_CLASS = r"\p{Alnum}\P{ASCII}"
_WORD = f"[{_WORD_CHAR_CLASS}]+"
_GAP = f"[^{_WORD_CHAR_CLASS}]*"

# Bytes used per anchor hash in a broadcast hash table.
_ANCHOR_BYTES = 96


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _windows(
    df: DataFrame,
    *passthrough_cols: str,
    first: str = "0",
    last: str = "size(words)",
    step: str = "1",
) -> DataFrame:
    """Explode ``words`` into n-grams of length ``width``, with a zero-based ``start`` and a hash.

    ``first``, ``last`` and ``step`` are SQL expressions that select the start positions. Only the
    positions are exploded, inside generated code, so the word array is never copied per window.
    """
    last = f"least({last}, size(words) - width)"
    starts = F.expr(
        f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}, {step}) END"
    )
    exploded = df.withColumn("start", F.explode(starts))
    window = F.slice("words", F.col("start") + 1, "width").alias("window")
    windows = exploded.select(*passthrough_cols, "start", "width", window)
    return windows.withColumn("hash", F.xxhash64("window"))


def _narrow_to_anchors(df: DataFrame) -> DataFrame:
    """Set ``width`` to the anchor width and ``step`` to a stride giving each window one anchor."""
    half_width = F.expr("int(width DIV 2)")
    return df.withColumns(
        {"width": F.col("width") - half_width, "step": half_width + 1}
    )


class Benchmark:
    """An n-gram index over a table of benchmark items with ``item_id`` and ``text`` columns."""

    def __init__(
        self, items: DataFrame, window_words: int = 10, max_broadcast: int = 128 * 2**20
    ):
        tokenized = items.select(
            "item_id", _extract_words(null_to_empty("text")).alias("words")
        )
        width = F.least(F.size("words"), F.lit(window_words))
        with_width = tokenized.withColumn("width", width).filter("width > 0")
        windows = _windows(with_width, "item_id")
        index = windows.groupBy(
            "hash", "width", F.concat_ws(" ", "window").alias("known")
        ).agg(F.collect_set("item_id").alias("item_ids"))
        index = broadcast_if_small(
            index.withColumnRenamed("hash", "key"), max_broadcast
        )
        self._known = index.drop("width")
        self._widths = sorted(index.agg(F.collect_set("width")).first()[0])
        # Use anchors only if they can be broadcast: a shuffle would copy the word array per anchor.
        anchors = materialize(
            _windows(_narrow_to_anchors(with_width)).select("hash").distinct(),
            "anchors",
        )
        self._anchors = (
            anchors if anchors.count() * _ANCHOR_BYTES <= max_broadcast else None
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the windows of ``texts``, prefiltered by anchor when anchors are available."""
        if self._anchors is None:
            return _windows(texts, "digest")
        anchors = _windows(
            _narrow_to_anchors(texts), "digest", "words", "step", step="step"
        )
        matched_anchors = anchors.join(F.broadcast(self._anchors), "hash", "left_semi")
        widened = matched_anchors.selectExpr(
            "digest", "words", "step", "start AS anchor", "width + step - 1 AS width"
        )
        return _windows(
            widened, "digest", first="greatest(anchor - step + 1, 0)", last="anchor"
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return ``digest``, ``hit_words`` and ``item_ids`` for each distinct contaminated text."""
        text = null_to_empty("text")
        tokenized = docs.select(
            digest(text).alias("digest"), _extract_words(text).alias("words")
        )
        with_width = tokenized.withColumn(
            "width", F.explode(F.lit(self._widths).cast("array<int>"))
        )
        # An equality would make the words part of the join key and copy them for each probe.
        # Spark null-checks the search value, so passing the window there would slice it twice.
        words_match = F.array_contains(
            F.array(F.concat_ws(" ", "window")), F.col("known")
        )
        hits = self._candidates(with_width).join(
            self._known, (F.col("hash") == F.col("key")) & words_match
        )
        # Collect positions and item ids as sets, bounded by the text length and the benchmark size.
        positions_and_ids = F.arrays_zip(
            F.sequence("start", F.col("start") + F.col("width") - 1).alias("word"),
            F.col("item_ids").alias("item_id"),
        )
        return (
            hits.select("digest", F.inline(positions_and_ids))
            .groupBy("digest")
            .agg(
                F.sort_array(F.collect_set("word")).alias("hit_words"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )

    def _with_findings(self, docs: DataFrame, match_col: str) -> DataFrame:
        matches = broadcast_if_small(
            self._findings(docs).select(F.struct("*").alias(match_col))
        )
        return docs.join(
            matches, digest(null_to_empty("text")) == F.col(match_col)["digest"], "left"
        )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids``."""
        match_col = unused_column_name(docs, "found")
        arrays = {
            n: F.coalesce(F.col(match_col)[n], F.array())
            for n in ("hit_words", "item_ids")
        }
        n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD)).cast("long")
        marked = self._with_findings(docs, match_col).withColumns(
            {"n_words": n_words, **arrays}
        )
        return marked.drop(match_col)

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, leaving all columns unchanged."""
        key_col = unused_column_name(docs, "found")
        matches = broadcast_if_small(
            self._findings(docs).select(F.col("digest").alias(key_col))
        )
        return docs.join(
            matches, digest(null_to_empty("text")) == F.col(key_col), "left_anti"
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``, keeping all rows."""
        match_col = unused_column_name(docs, "found")

        def concat_unmatched(tokens: Column) -> Column:
            positions = F.sequence(F.lit(0), F.size(tokens) - 1)
            unmatched_positions = F.array_except(
                positions, F.col(match_col)["hit_words"]
            )
            return F.array_join(
                F.transform(unmatched_positions, lambda i: tokens[i]), ""
            )

        # Pass the tokens through a lambda so they are computed once, not once per word.
        tokens = F.array(F.regexp_extract_all("text", F.lit(_WORD + _GAP), 0))
        cleaned = F.concat(
            F.regexp_extract("text", _GAP, 0), F.transform(tokens, concat_unmatched)[0]
        )
        text = F.when(F.isnull(match_col), F.col("text")).otherwise(cleaned)
        return (
            self._with_findings(docs, match_col)
            .withColumn("text", text)
            .drop(match_col)
        )

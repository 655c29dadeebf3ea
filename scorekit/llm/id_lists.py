"""Filter documents by a list of ids while avoiding a shuffle of non-matching texts.

Small lists are broadcast. For larger lists, a bounded-size Bloom filter pre-filters the documents,
so only candidate rows are shuffled for the join. Both strategies return the same rows.
"""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifiers
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.runtime.workspace import MAX_BROADCAST_ROWS, checkpoint

# Each id sets three bits in one 64-bit word. Six ids per word gives a false positive rate of about 2%.
_IDS_PER_WORD = 6
_WORDS_PER_PAGE = 64

# The filter is capped at about 40 MB. Above the ids-per-word limit, it saturates and most rows would pass.
MAX_FILTER_WORDS = 1 << 22
_MAX_IDS_PER_WORD = 32


class IdList:
    """A narrow DataFrame with a ``doc_id`` column, checkpointed once. ``rows`` exposes it with a join hint."""

    def __init__(self, df: DataFrame):
        self._stored = checkpoint(df)
        self._length = self._stored.count()
        self._is_short = self._length <= MAX_BROADCAST_ROWS
        self.rows = self._stored.hint("broadcast" if self._is_short else "merge")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id appears in the list at least once (semi join). Null ids never match."""
        return self._pick(docs, listed=True)

    def exclude(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`keep` drops (anti join)."""
        return self._pick(docs, listed=False)

    def _pick(self, docs: DataFrame, listed: bool) -> DataFrame:
        if self._is_short or self._length > _MAX_IDS_PER_WORD * MAX_FILTER_WORDS:
            return docs.join(
                self.rows, "doc_id", "left_semi" if listed else "left_anti"
            ).select(*quote_identifiers(docs.columns))
        rows = self._with_bits(pack_row(docs, doc_id=F.col("doc_id"))).join(
            self._filter, "page", "left"
        )
        might_match = F.expr(
            "doc_id IS NOT NULL AND (try_element_at(words, word) & bits) <=> bits"
        )
        ids = (
            self._stored.selectExpr("doc_id", "true AS listed").distinct().hint("merge")
        )
        # Use an outer join, because Spark would push a semi or anti join down ahead of the Bloom filter.
        joined = rows.where(might_match).join(ids, "doc_id", "left")
        selected = joined.where(F.col("listed").isNotNull() == listed).select(
            "row", "doc_id"
        )
        if not listed:
            selected = selected.union(rows.where(~might_match).select("row", "doc_id"))
        return unpack_row(selected, doc_id=F.col("doc_id"))

    @cached_property
    def _filter(self) -> DataFrame:
        """The broadcast Bloom filter, stored as one ``words`` map per non-empty ``page``."""
        words = (
            self._with_bits(self._stored)
            .groupBy("page", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        pages = words.groupBy("page").agg(
            F.expr("map_from_entries(collect_list(struct(word, bits))) AS words")
        )
        return F.broadcast(checkpoint(pages))

    def _with_bits(self, rows: DataFrame) -> DataFrame:
        """Add each id's Bloom filter bitmask (``bits``) and its location (``page`` and ``word``)."""
        n_words = min(ceil(self._length / _IDS_PER_WORD), MAX_FILTER_WORDS)
        id_hash = "xxhash64(bigint(doc_id))"
        word_index = f"pmod(shiftright({id_hash}, 18), {n_words})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({id_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        location = {
            "page": f"{word_index} DIV {_WORDS_PER_PAGE}",
            "word": f"tinyint({word_index} % {_WORDS_PER_PAGE})",
        }
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in (location | {"bits": bitmask}).items()}
        )

"""An exact Jaccard self-join on word shingles, which returns the groups that its links form.

1. Shingles get one global order, rare ones first. Two similar sets must then share keys within
   short prefixes, so only those keys are shuffled. Equal sets are reduced to one beforehand.
2. The smallest id with a key leads it, and a leader's *cell* holds every set with a key that it
   leads. Each similar pair meets in a cell, and a set travels once per leader.
3. A cell is joined in a :class:`SetTrie`. A large cell is joined block by block, after which only the
   sets outside its largest group have to meet the other blocks.

No pair is ever listed: a block returns one edge for each set that it connects.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.components import connected_components
from scorekit.llm.id_lists import IdList
from scorekit.llm.pieces import overlapping_words
from scorekit.llm.set_trie import SetTrie
from scorekit.llm.tasks import (
    Columns,
    BroadcastModel,
    select_docs_with_id,
    map_texts,
    apply_text_udf,
    scan_texts,
)
from scorekit.llm.texts import (
    HashedWords,
    Texts,
    hash_uint64,
    sorted_unique_per_sequence,
)
from scorekit.runtime.workspace import ScratchTable, broadcast_if_small, checkpoint

_WORD_SLOTS = 1 << 20
_SHINGLE_SLOTS = 1 << 22
_BATCHES_PER_COUNT = 8

# A set weighs at least so many shingles, which bounds the number of sets in a block.
_MIN_WEIGHT = 512

# Unrelated texts share any shorter run of words too often for it to serve as a key.
_KEY_WORDS = 5

# A prefix has a spare key for so many shingles, and each is one more that a similar set must share.
_SHINGLES_PER_EXTRA_KEY = 32


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by how often they were seen to repeat, then by how common their words are.

    Both are read from hashed tables of a fixed size. Any order gives the same links; a good one
    keeps unrelated documents from meeting.
    """

    width: int
    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, width: int) -> "ShingleOrder":
        def count_repeats(
            batches: Iterator[tuple[np.ndarray, Texts]],
        ) -> Iterator[Columns]:
            parts = (
                words
                for _, texts in batches
                for words in overlapping_words(texts, width)
            )
            for group in batched(parts, _BATCHES_PER_COUNT):
                yield _count_duplicate_hashes(
                    [words.hashes for words in group], 0, _WORD_SLOTS
                )
                yield _count_duplicate_hashes(
                    [words.shingles(width).hashes for words in group],
                    _WORD_SLOTS,
                    _SHINGLE_SLOTS,
                )

        totals = scan_texts(docs, count_repeats, "slot int, n long").groupBy("slot")
        seen = totals.agg(
            F.expr("CAST(2 * log2(sum(n)) AS TINYINT) AS level")
        ).toArrow()
        levels = np.zeros(_WORD_SLOTS + _SHINGLE_SLOTS, np.uint8)
        levels[seen["slot"].to_numpy()] = seen["level"].to_numpy()
        word_levels, shingle_levels = np.split(levels, [_WORD_SLOTS])
        # In a large corpus every slot is hit by chance, so only the fullest tenth count as common.
        noise = np.quantile(shingle_levels, 0.9, method="higher")
        return cls(
            width,
            word_levels,
            np.minimum((np.maximum(shingle_levels, noise) - noise + 1) // 2, 31),
        )

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles as ascending tokens, and their offsets.

        A token has 5 bits for the shingle's level, 7 for the mean level of its words, and 52 of hash.
        """
        tokens, offsets = zip(*map(self._tokens, overlapping_words(texts, self.width)))
        tokens = np.concatenate(tokens)
        return sorted_unique_per_sequence(tokens, sum(offsets))

    def _tokens(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        shingles = words.shingles(self.width)
        totals = ragged.lengths_to_offsets(
            self.word_levels[_hashes_to_slots(words.hashes, _WORD_SLOTS)]
        )
        commonness = (totals[shingles.stops] - totals[shingles.firsts]) // self.width
        repeated = self.shingle_levels[
            _hashes_to_slots(shingles.hashes, _SHINGLE_SLOTS)
        ].astype(np.uint64)
        return (
            repeated << 59 | commonness.view(np.uint64) << 52 | shingles.hashes >> 12,
            shingles.offsets,
        )


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _count_duplicate_hashes(
    parts: list[np.ndarray], first_slot: int, n_slots: int
) -> Columns:
    hashes = np.sort(np.concatenate(parts))
    repeated, n_later = np.unique(
        hashes[~ragged.run_starts(hashes)], return_counts=True
    )
    return {
        "slot": (first_slot + _hashes_to_slots(repeated, n_slots)).astype(np.int32),
        "n": n_later + 1,
    }


def prefix_keys(
    tokens: np.ndarray, offsets: np.ndarray, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each ordered set, :func:`keys_in_common` of which any similar set has, and their offsets.

    A key is a hash of ``span`` consecutive tokens. A token that the other set lacks spoils ``span``
    keys at most, and one that it adds spoils fewer. That comes to no more than ``span * (1 -
    threshold)`` of all keys, so the first common key lies within a prefix that is just longer.
    """
    slack, sizes = 1 - threshold, np.diff(offsets)
    span = ceil(_KEY_WORDS / width)
    while span > 1 and 2 * span * slack > 1:
        span -= 1
    spoiled = sizes * span * slack.numerator // slack.denominator
    lengths = np.minimum(spoiled + 1 + sizes // _SHINGLES_PER_EXTRA_KEY, sizes)
    places = ragged.concat_ranges(offsets[:-1], lengths)
    ends = np.repeat(offsets[1:], lengths)
    keys = tokens[places]
    for step in range(1, span):
        keys = hash_uint64(keys) + tokens.take(places + step, mode="clip") * (
            places + step < ends
        )
    return keys.view(np.int64), ragged.lengths_to_offsets(lengths)


def min_shared_keys(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """How many keys a set shares with a similar one at least: one, and the smaller set's spare keys."""
    return (
        1
        + sizes
        * threshold.numerator
        // threshold.denominator
        // _SHINGLES_PER_EXTRA_KEY
    )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, per row.

    A document's set is its distinct runs of ``width`` words, split at ASCII white space and with A to
    Z in lower case; a shorter text is one shingle. Two sets link if their Jaccard similarity is at
    least ``threshold``, compared in integers. A null text or one without words links with nothing.
    Rows without an id are left out, and rows that share an id share their links. One task joins
    about ``block_shingles`` shingles at a time, which has no effect on the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    order = BroadcastModel(docs.sparkSession, ShingleOrder.fit(docs, width))
    join = _SimilarityJoin(
        select_docs_with_id(docs),
        order,
        Fraction(threshold).limit_denominator(),
        block_shingles,
    )

    signatures = ScratchTable(join.signatures())
    sizes = checkpoint(signatures.rows.select("doc_id", "n_shingles"))
    sets = signatures.rows.where("n_shingles > 0")
    equal_sets = _assign_group_leaders(sets.select("doc_id", "digest"), "digest")
    copies = broadcast_if_small(equal_sets.where("doc_id > leader"))
    cells = checkpoint(
        _assign_candidate_groups(sets.join(copies, ["doc_id", "digest"], "left_anti"))
    )
    signatures.drop()

    roots = join.components(cells, copies.select("doc_id", "leader"))
    return _add_component_labels(sizes, roots).select(
        "doc_id", "n_shingles", F.col("label").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows whose id is the smallest of its group in :func:`jaccard_components`, or is null.

    Of several rows with the same id only one stays: that with the least text.
    """
    groups = (
        jaccard_components(docs, width, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    crowded = IdList(groups.where("doc_id > component_id OR count > 1"))
    kept = crowded.exclude(docs)
    repeated_ids = crowded.rows.where("doc_id = component_id")
    if not repeated_ids.isEmpty():
        repeated = IdList(repeated_ids).keep(docs).groupBy("doc_id")
        least = F.min_by(
            F.struct("*"), F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
        )
        kept = kept.unionByName(repeated.agg(least.alias("row")).select("row.*"))
    return kept


def _assign_group_leaders(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` another document has too, with the smallest such id as ``leader``."""
    ids = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    # Shared keys grow with the corpus, so they are never broadcast. Once stored, a hot one can be split.
    return rows.join(
        checkpoint(ids.where("leader < last").drop("last")).hint("merge"), key
    )


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """The ``leader`` of each cell that a set is in. One with too few shared keys is in none.

    The remaining sets elect their leaders anew, which drops cells of one and merges others.
    """
    shared = _assign_group_leaders(
        sets.select("doc_id", F.explode("prefix").alias("key")), "key"
    )
    found = shared.groupBy("doc_id").agg(
        F.count("*").alias("n_keys"), F.collect_set("leader").alias("leaders")
    )
    plausible = sets.join(found, "doc_id").where("n_keys >= keys_needed")
    members = checkpoint(
        plausible.select("doc_id", "n_shingles", F.explode("leaders").alias("cell"))
    )
    return _assign_group_leaders(members, "cell").drop("cell").distinct()


def _add_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("root", "doc_id")).drop("root")


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    order: BroadcastModel[ShingleOrder]
    threshold: Fraction
    block_shingles: int

    def signatures(self) -> DataFrame:
        """Each set's size, a digest of it, and its :func:`prefix_keys`."""
        order, threshold = self.order, self.threshold

        def sign(ids: np.ndarray, texts: Texts) -> Columns:
            tokens, offsets = order.value.sets(texts)
            digests = np.column_stack(
                [
                    ragged.sums(tokens, offsets),
                    ragged.sums(hash_uint64(tokens), offsets),
                ]
            )
            return {
                "doc_id": ids,
                "n_shingles": np.diff(offsets),
                "keys_needed": min_shared_keys(np.diff(offsets), threshold),
                "digest": [digest.tobytes() for digest in digests],
                "prefix": ragged.to_lists(
                    *prefix_keys(tokens, offsets, order.value.width, threshold)
                ),
            }

        fields = "doc_id long, n_shingles long, keys_needed long, digest binary, prefix array<long>"
        return map_texts(self.texts, sign, fields)

    def components(self, cells: DataFrame, known_links: DataFrame) -> DataFrame:
        """The roots of all documents, given the members of each leader's cell."""
        large = broadcast_if_small(
            self._block_counts(cells, "n_blocks").where("n_blocks > 1")
        )
        members = cells.join(large, "leader", "left").withColumn(
            "block", _block_id("n_blocks")
        )
        tasks = members.selectExpr(
            "doc_id", "doc_id AS label", "xxhash64(leader, block) AS task"
        )
        roots = connected_components(self._links(tasks).union(known_links))
        if large.isEmpty():
            return roots
        tasks = checkpoint(
            self._tasks_across_blocks(
                _add_component_labels(members.where("n_blocks > 1"), roots)
            )
        )
        if tasks.isEmpty() or (links := checkpoint(self._links(tasks))).isEmpty():
            return roots
        return connected_components(roots.union(links))

    def _block_counts(self, members: DataFrame, name: str) -> DataFrame:
        weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
        return members.groupBy("leader").agg(
            F.ceil(weight / self.block_shingles).alias(name)
        )

    def _tasks_across_blocks(self, members: DataFrame) -> DataFrame:
        """Bring every block of a cell together with the sets outside the cell's largest group."""
        members = checkpoint(members)
        group_sizes = members.groupBy("leader", "label").count()
        largest = group_sizes.groupBy("leader").agg(
            F.expr("max_by(label, struct(count, label)) AS label")
        )
        strays = members.join(
            broadcast_if_small(largest), ["leader", "label"], "left_anti"
        )
        n_parts = broadcast_if_small(self._block_counts(strays, "n_parts"))
        hosts = members.join(n_parts, "leader").withColumn(
            "part", _explode_range("n_parts")
        )
        guests = strays.join(n_parts, "leader").withColumn("part", _block_id("n_parts"))
        meetings = hosts.unionByName(
            guests.withColumn("block", _explode_range("n_blocks"))
        )
        return meetings.selectExpr(
            "doc_id", "label", "xxhash64(leader, block, part) AS task"
        ).distinct()

    def _links(self, tasks: DataFrame) -> DataFrame:
        """Edges between the labels that turn out to be connected among the documents of a task."""
        order, threshold = self.order, self.threshold

        def to_sets(texts: Texts) -> Columns:
            tokens, offsets = order.value.sets(texts)
            return {
                "tokens": [part.tobytes() for part in np.split(tokens, offsets[1:-1])]
            }

        def join_block(block: pa.Table) -> pa.Table:
            sets = block["tokens"].to_pylist()
            labels = block["label"].to_numpy()
            offsets = ragged.lengths_to_offsets([len(tokens) // 8 for tokens in sets])
            linked = SetTrie(np.frombuffer(b"".join(sets), np.uint64), offsets).link(
                labels, threshold
            )
            return pa.table(
                {"label": labels[linked != labels], "linked": linked[linked != labels]}
            )

        members = IdList(tasks)
        tokens = apply_text_udf(to_sets, "tokens binary")["tokens"].alias("tokens")
        sets = members.keep(self.texts).select("doc_id", tokens)
        blocks = sets.join(members.rows, "doc_id").drop("doc_id").groupBy("task")
        return blocks.applyInArrow(join_block, "label long, linked long")


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(count)), F.col(count))


def _explode_range(count: str) -> Column:
    return F.expr(f"explode(sequence(0L, {count} - 1))")

"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words\n",
    "12 345 !!! ...",
    "it's we'll 'tis don't  I'M",
    "a\x00b \x00 \x1c\x1f c",
    "no break   em\u0085next    ",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße",
    "日本語のテキスト 中文 🙂🙂 🙂",
    "x<|endoftext|>y <|endoftext|> <|ENDOFTEXT|> <|startoftext|>\n\n z",
    "a" * 3001 + " " * 70 + "=" * 999,
    "again " * 300,
]

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row row_no label leader root node count score shard slot section position removed spans cut "
    "checksum size draw own word n lists accepted n_tokens odd.name"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **more,
) -> DataFrame:
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **more})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``id_column``, nulls last."""
    return df.toArrow().sort_by(id_column).to_pylist()


def random_text(n_words: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def make_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots

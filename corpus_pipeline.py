"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the input table directory. All but the last stage preserve their input columns, regardless of name.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.decontamination import drop_contaminated
from scorekit.llm.jaccard import drop_near_duplicates
from scorekit.llm.jobs import PACKING, PACKING_TOKENIZER, resolve_tokenizer_path
from scorekit.llm.language import LanguageIdentifier
from scorekit.llm.packing import pack_sequences, explode_pieces
from scorekit.llm.repeats import remove_duplicate_substrings
from scorekit.runtime.workspace import ScratchTable
from scorekit.sources.tables import load_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including null texts and texts with no letters.

    Predictions depend only on the text, so duplicate rows get the same result. If no row has a ``lang``
    label to train on, all rows are kept.
    """
    model = LanguageIdentifier.fit(docs)
    return docs.where(model.prediction(spark)["accepted"]) if model.languages else docs


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    Rows with null or empty text or a null id are kept. Rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents left blank.

    If present, ``n_chars`` is recomputed for modified texts. Rows with null or empty text or a null id
    pass through unchanged, and duplicate rows get the same result.
    """
    removed_col = "removed" + "_" * max(map(len, docs.columns))
    is_modified = F.size(removed_col) > 0
    deduped_df = remove_duplicate_substrings(docs, cuts_column=removed_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.where(~is_modified | F.col("text").rlike(r"\S")).drop(removed_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    A document with passages removed is also dropped if its original in the ``documents`` table contained an
    item and five consecutive words of that item remain. All rows sharing a contaminated document's id are
    dropped. Rows with null or empty text or a null id are kept.
    """
    try:
        original_docs = load_table(spark, sf_dir, "documents")
    except FileNotFoundError:
        original_docs = None
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), originals=original_docs
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning each piece with its position.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed once per
    occurrence, and rows with a null id are skipped.
    """
    pieces_df = explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES[:-1]:
        scratch_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table is not None:
            previous_table.drop()
        docs = scratch_table.rows
        previous_table = scratch_table
    return STAGES[-1][1](spark, docs, sf_dir)

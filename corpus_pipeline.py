"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
``n_chars`` is updated when a stage shortens the text. Null or empty texts are dropped in the first
stage and duplicate rows in the third. Nulls in other columns and extra columns pass through,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from landfall.llm.decontamination import flag_contamination
from landfall.llm.jaccard_join import drop_near_duplicates
from landfall.llm.language_id import identify_languages, train_language_models
from landfall.llm.line_dedup import WORD_PATTERN, remove_similar_lines
from landfall.llm.queries import build_packing_manifest, read
from landfall.sources.scratch import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    classified_df = identify_languages(
        _nest_extra_columns(docs), train_language_models(docs)
    )
    return _unnest_extra_columns(classified_df.filter("NOT rejected"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that lose all their words."""
    deduped_df = remove_similar_lines(_nest_extra_columns(docs))
    filtered_df = _unnest_extra_columns(
        deduped_df.filter(f"n_removed_lines = 0 OR text RLIKE r'{WORD_PATTERN}'"), docs
    )
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = flag_contamination(
        _nest_extra_columns(docs), read(spark, sf_dir, "benchmark")
    )
    return _unnest_extra_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read(spark, sf_dir)
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a struct so an operator's output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else nested_df["others"][name].alias(name)
            for name in docs.columns
        )
    )

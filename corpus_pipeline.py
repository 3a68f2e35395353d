"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus
tables. All stages except the last preserve their input columns. See ``loamline.llm`` for how null
and duplicate IDs, extra columns and empty tables are handled. Long texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loamline.llm.corpus import read_table, materialize_with_cleanup
from loamline.llm.decontamination import drop_contaminated
from loamline.llm.jobs import TRAINING_MIXTURE, read_fitness_labels
from loamline.llm.mixing import mix_documents
from loamline.llm.near_duplicates import drop_near_duplicates
from loamline.llm.quality_classifier import drop_low_quality
from loamline.llm.repeated_lines import deduplicate_lines
from loamline.session import default_settings
from loamline.storage import Folder, table_path

# Cap the Arrow batch size: executors and their Python workers never release the memory used by
# their largest batch, and by default a batch holds 10,000 full texts.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects or whose text is null or has no words.

    Documents that score exactly the threshold are kept.
    """
    with default_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_low_quality(docs, read_fitness_labels(spark, sf_dir))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long lines and frequent lines, and drop documents left empty.

    The first occurrence in the document with the smallest ID is kept.
    """
    return deduplicate_lines(docs)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Two documents match if they are at least 80% similar, either now or in the raw ``documents``
    table, before line deduplication removed their shared lines. Texts with no words never match.
    """
    has_raw_docs = Folder(spark, table_path(sf_dir, "documents")).exists()
    raw_docs = read_table(spark, sf_dir, "documents") if has_raw_docs else None
    with default_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(
            docs, shingle_words=5, min_percent=80, uncleaned=raw_docs
        )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item. Texts with no words are kept."""
    with default_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document per epoch it is sampled in, excluding texts with no words.

    Sampling ties are broken by ID. Mixture columns overwrite input columns of the same name.
    """
    return mix_documents(docs, TRAINING_MIXTURE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read back for the next
    stage. A stage's intermediate tables are cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All but the last return
documents. Rows with a null ``doc_id`` are dropped, null text is treated as empty, nulls in other columns pass
through, columns outside the document schema are dropped, and empty input gives empty output. Very long texts are
evaluated without truncation. Each stage retains only the scratch tables that its result depends on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.corpus import deduplicate_by_id, read_corpus_table, store, without
from skillgrade.llm.decontamination import find_benchmark_matches
from skillgrade.llm.jaccard_join import similarity_classes
from skillgrade.llm.packing import pack_documents
from skillgrade.llm.pretokens import default_tokenizer
from skillgrade.llm.quality import classify_quality, is_held_out
from skillgrade.llm.sanitise import sanitise
from skillgrade.sources.workspace import scoped, scratch

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


@scoped
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. A probability of 0.5 passes; duplicates are treated alike."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return without(
        docs.select(*DOCUMENT), classify_quality(docs, labels).where("predicted = 0")
    )


@scoped
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (0.8, five-word shingles) and keep one row each, with the lowest id."""
    components = similarity_classes(docs, width=5, threshold=0.8)
    canonical_docs = without(
        docs.select(*DOCUMENT), components.where("component_id < doc_id")
    )
    return deduplicate_by_id(
        canonical_docs, [F.md5(F.coalesce("text", F.lit(""))), *DOCUMENT[2:]]
    )


@scoped
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units.

    Rows with the same id are kept or dropped together.
    """
    return without(
        docs.select(*DOCUMENT),
        find_benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


@scoped
def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask identifiers and terms that could reveal them in every row, and recompute ``n_chars``."""
    masked = sanitise(docs, carry=["lang", "source"])
    n_chars = F.length("text").cast("long").alias("n_chars")
    return masked.select("doc_id", "text", "carried.lang", "carried.source", n_chars)


@scoped
def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document piece with its token ids, its position in a sequence, and the sequence's tier and step.

    Duplicate rows are each packed, and pieces of equal length keep their order.
    """
    packing = pack_documents(docs, default_tokenizer())
    return packing.pieces.join(packing.sequences, "sequence_id").select(
        *packing.pieces.columns, "tier", "step"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Intermediate tables are deleted once a stage's result is stored, so only the packed sequences remain.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    with scratch() as scope:
        for name, stage in STAGES:
            docs = store(stage(spark, docs, data_dir), name)
            scope.sweep(docs)
        return scope.keep(docs)

"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and writes its
result before the next begins, so a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrelake.llm.line_quality import ACCEPT_SCORE, fit_line_model, held_out, quality_score
from fibrelake.llm.mixing import mix_sources
from fibrelake.llm.near_duplicates import keep_one_of_each
from fibrelake.llm.packing import pack_documents, summarise_pieces
from fibrelake.llm.surrogates import new_key, with_surrogates
from fibrelake.llm.tables import read_documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, fitted on the labels table, does not reject."""
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return docs.where(quality_score("text", model) >= ACCEPT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data, and their new lengths."""
    text = with_surrogates("text", new_key())["text"]
    columns = docs.columns
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    # Ids can be missing or repeated, so the whole document decides.
    row = F.xxhash64("doc_id", "source", "text")
    taken = mix_sources(docs.withColumn("doc_id", row)).where("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias("_row")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    repeated = docs.withColumn("_row", row).join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the mix lies in the training sequences."""
    return summarise_pieces(pack_documents(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document has are cut, scarce languages are repeated until they
have their share, and everything is packed into token sequences. Each stage's
result is written before the next one starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import jaccard_join, mixing, packing, repeated_passages, toxicity
from eventide.llm.shared import give_back_memory, land, read_documents

MOST_USES = 4.0  # of one document: further repeats teach a model little


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    classifier = toxicity.fit(docs, labels)
    give_back_memory()  # the texts it learned from
    return toxicity.drop_toxic(docs, classifier)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group the document with the smallest id stays."""
    copies = jaccard_join.similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts lose what an earlier one has; a text of which nothing is left goes."""
    cut = repeated_passages.remove_repeats(docs)
    # A cut can leave part of a character, which is no text.
    text = F.when(F.col("n_removed") > 0, F.replace(
        F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))).otherwise(
        F.col("kept").cast("string"))
    return (cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document is used at least once, those of scarce languages more often.

    A language that would need more repeats than ``MOST_USES`` stays below its share.
    """
    rates = mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")), mixing.TARGETS,
                       least=1.0, most=MOST_USES)
    uses = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select(
        "doc_id", mixing.copies().alias("uses"))
    return (docs.join(uses, "doc_id", "left")
            .withColumn("use", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.coalesce("uses", F.lit(1))))))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

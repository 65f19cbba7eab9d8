"""From raw documents to training tokens.

Documents pass through the stages in order: unfit ones go, one of each group of near
copies stays, personal data is blanked, sources are mixed to their target weights, and
what is left is encoded. Each stage's result is written as Parquet and read again, so a
lost executor never repeats earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.mixing import mix_documents
from ridgeline.llm.near import keep_one
from ridgeline.llm.pieces import encode_pieces
from ridgeline.llm.pii import fit_judge, redact
from ridgeline.llm.quality import keep_fit
from ridgeline.session import scratch_path
from ridgeline.sources.tables import read_table


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the table ``labels``."""
    return keep_fit(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    clean = redact(docs, judge=fit_judge(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mixture, once for each epoch that has them."""
    return mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the end id."""
    coded = encode_pieces(docs.select("doc_id", "lang", "source", "text"))
    return coded.select("doc_id", "lang", "source", "encoded.n_tokens", "encoded.ids")


STAGES = [("quality rules", drop_unfit), ("near duplicates", drop_copies), ("personal data", blank_personal_data),
          ("source mixing", mix), ("piece encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` of ``folder`` through all stages; ``labels`` says which are good."""
    docs = read_table(spark, folder, "documents")
    base = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Tables and production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewash.llm.fitting import is_held_out
from tablewash.llm.url_filter import ALLOW, BLOCK, UrlRule
from tablewash.queries.tables import load_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
PAGE_METADATA = ("lang", "source", "n_chars")
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
VECTOR_SCALE = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the 20% of documents in the holdout set."""
    labels_df = load_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    return labels_df.select("doc_id", col(label_col).alias("label"))

"""Training configuration shared by mixing and packing: tokenizer, sequence length and weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, when

from steelyard.llm.mixing import WILDCARD, Mixture
from steelyard.llm.packing import pack_documents
from steelyard.llm.tokenizing import token_count, resolve_vocabulary_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096

# Documents have no domain column, so it is derived from the source. Unlisted sources map to web.
WEB = "web"
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}

# Relative weights among siblings in the domain > language > source hierarchy. The default is 1.
WEIGHTS = {
    (WEB,): 5,
    ("books",): 3,
    ("news",): 2,
    (WILDCARD, "en"): 3,
}


def domain() -> Column:
    domain_expr = lit(WEB)
    for name, sources in DOMAIN_SOURCES.items():
        domain_expr = when(col("source").isin(*sources), name).otherwise(domain_expr)
    return domain_expr


def tokens() -> Column:
    """Return a document's token count, including the end-of-document token."""
    return token_count("text", resolve_vocabulary_file(TOKENIZER)) + 1


def mixture(max_epochs: float) -> Mixture:
    return Mixture([domain(), "lang", "source"], WEIGHTS, max_epochs)


def pieces(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, resolve_vocabulary_file(TOKENIZER), END_ID, SEQUENCE_LENGTH
    )


def build_piece_index(packed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each piece's position, a checksum of its token ids and any `passthrough_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["doc_tokens", "sequence_id", "offset", "curve_key"]
    return packed.select(
        "doc_id", "start", "length", checksum, *position_cols, *passthrough_cols
    )

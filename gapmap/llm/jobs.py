"""Corpus jobs over a folder of tables: `documents`, `pages`, `labels`, `benchmark`, `embeddings`
and `conversations`. Each is a function of (spark, data_dir) that covers its whole table.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.llm import bpe, chats, decontamination, near_duplicates, packing, pages, quality, token_files, toxicity, urls, vectors
from gapmap.storage import read_table, run_folder

#: Which web hosts and sections are taken into the corpus.
URL_RULES = [
    urls.UrlRule("org", "/", "allow"),
    urls.UrlRule("example.org", "/es/", "block"),
    urls.UrlRule("example.org", "/en/1", "block"),
    urls.UrlRule("com", "/fr/", "allow"),
    urls.UrlRule("com", "/de/", "block"),
]

#: Ends each document in the token files.
END_OF_DOCUMENT = 2

#: Ends each document in the packed sequences, and how many tokens a sequence holds.
SEPARATOR, SEQUENCE_TOKENS = 0, 2048

#: A document is taken to be what a classifier looks for from this score on.
ACCEPTED_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its token count, and digests of its token ids and of the text decoded from them.

    Shows that the encoding is what the tokenizer's users expect and that it loses nothing.
    """
    automaton = bpe.load_automaton(spark, tokenizer_file("byte_bpe_50k.json"))
    ids = bpe.encode_text(F.col("text"), automaton)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), automaton), 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns, per document read back from them, where its ids
    start in the whole sequence, how many there are, and their checksum."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), token_files.ids_crc32("token_ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the corpus into as few sequences of 2048 tokens as it can. Returns per piece of a document
    its tokens' checksum, the sequence that holds it and its place there."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.write_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEPARATOR, SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", token_files.ids_crc32("token_ids")).drop("token_ids")
    packed = packing.pack_pieces(digests, SEQUENCE_TOKENS)
    return packed.withColumn("length", F.col("length").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its host and path, the URL rule that decides, and whether the page is allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie inside 13-word passages of benchmark items, which items
    those are (as count and digest), and whether they make up a twentieth of the text or more."""
    found = decontamination.find_benchmark_passages(F.col("text"), read_table(spark, data_dir, "benchmark"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        decontamination.words_hit(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def _remainder(divisor: int) -> Column:
    """Remainder of the checksum of a document's id, by which texts are held out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def _judged(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how likely it is of good quality. A quarter of the ids is held out of training, so
    that the model can be judged on texts it has not seen."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    weights = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out), "quality")
    return _judged(docs, quality.quality_score(F.col("text"), weights), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how likely it is toxic. A third of the ids is held out of training, so that the
    models can be judged on texts they have not seen."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder(3) == 1
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic")
    return _judged(docs, toxicity.toxicity_score(F.col("text"), model), held_out)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding how many others of its label are nearly the same, its group, and whether it is the
    one to keep."""
    return vectors.link_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of near copies (85 % of three-word shingles in common) and whether it is
    the one to keep."""
    return near_duplicates.find_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as training text, each once and in its longest version."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages_read = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = pages.extract_articles(pages_read)
    return articles.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

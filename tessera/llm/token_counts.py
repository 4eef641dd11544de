"""Token counts of whole texts by a given tokenizer file, without keeping the tokens.

The counting function gets Arrow batches, cuts very long texts where no token can span the cut,
groups the parts into encoder calls of about equal bytes and returns lengths only.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import whole_text
from tessera.sources.tables import read_table

SPACE_MARK = "▁"


def safe_parts(text: str, max_chars: int) -> list[str]:
    """Cut before single words, so that a tokenizer that marks word starts gives the same tokens.

    Each cut removes one space, which the encoder's own leading space mark stands for.  A cut
    follows a character other than white space and never leaves an empty rest, so runs of spaces stay whole.
    """
    parts, start = [], 0
    while len(text) - start > max_chars:
        cut = text.find(" ", start + max_chars)
        while cut > 0 and (text[cut - 1] in (" ", SPACE_MARK) or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        parts.append(text[start:cut])
        start = cut + 1
    parts.append(text[start:])
    return parts


def _piece_encoder(model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    # Texts may be cut if spaces and letters stay as they are and no piece reaches over a word's start.
    plain = "".join(encoder.encode("ﬁ  x ", out_type=str)) == "▁ﬁ▁▁x▁"
    pieces = (encoder.id_to_piece(i).lstrip(SPACE_MARK) for i in range(encoder.get_piece_size()))
    return (lambda texts: [len(ids) for ids in encoder.encode(texts, num_threads=1)],
            plain and not any(SPACE_MARK in piece for piece in pieces))


def _json_encoder(model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(model.decode())
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: [len(e.ids) for e in encoder.encode_batch(texts, add_special_tokens=False)], False


def token_count(text: Column, tokenizer: str, batch_bytes: int = 1 << 20, part_chars: int = 1 << 16) -> Column:
    """Number of tokens of each whole text, as the tokenizer's own library gives them.

    ``tokenizer`` is a sentencepiece ``.model`` or a tokenizers ``.json`` file, read once here and sent
    with the function (its size is that of a vocabulary).  No begin, end or padding tokens are counted.
    A null or empty text has 0 tokens.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    load = _piece_encoder if tokenizer.endswith(".model") else _json_encoder

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, may_cut = load(model)
        for batch in batches:
            counts = [0] * len(batch)
            owners: list[int] = []
            parts: list[str] = []
            held = 0

            def flush() -> None:
                for owner, n in zip(owners, lengths(parts)):
                    counts[owner] += n
                owners.clear()
                parts.clear()

            for i, value in enumerate(batch):
                whole = value.as_py() or ""
                for part in safe_parts(whole, part_chars) if may_cut else [whole]:
                    owners.append(i)
                    parts.append(part)
                    held += len(part)
                    if held >= batch_bytes:
                        flush()
                        held = 0
            flush()
            yield pa.array(counts, pa.int64())

    return count(text)


def document_token_counts(docs: DataFrame, tokenizer: str, context: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``context`` tokens.

    One row per input row, repeated rows included; a null text counts as empty.
    """
    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                          token_count(whole_text(), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def run_document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return document_token_counts(read_table(spark, folder, "documents"), tokenizer)

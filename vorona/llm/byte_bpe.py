"""Byte-level BPE encoding and decoding with the ranks of a local file.

The tiktoken library encodes; long texts reach it in parts.  A part ends after
a letter or digit with a space or line feed behind it: no match of the split
pattern runs across such a place, so the parts' ids joined are the text's ids.
Runs of white space too long for the library's pattern matcher are one match
by the pattern's rules and are encoded as such.  Ids are decoded to raw bytes,
which need not be valid text where a document was cut between tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters after which a part ends at the next safe place.
PART_CHARS = 100_000
#: Bytes of results that are handed back at once.
RESULT_BYTES = 16 << 20

_SAFE_END = re.compile(r"[^\W_](?=[ \n])")
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{%d,}" % PART_CHARS)


@lru_cache(maxsize=2)
def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The encoding that the lines ``<token in base64> <rank>`` describe."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > PART_CHARS and (end := _SAFE_END.search(text, at + PART_CHARS)):
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text, special tokens read as ordinary text."""
    if len(text) <= PART_CHARS:
        return encoding.encode_to_numpy(text, disallowed_special=())
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        ids += [encoding.encode_to_numpy(part, disallowed_special=()) for part in _parts(text[at:run.start()])]
        # the last space of a run belongs to what follows it
        at = run.end() - (run.end() < len(text))
        ids.append(np.array(encoding._encode_single_piece(text[run.start():at]), np.uint32))
    ids += [encoding.encode_to_numpy(part, disallowed_special=()) for part in _parts(text[at:])]
    return np.concatenate(ids)


def _with_converted(rows: DataFrame, source: str, out: str, keep: list[str], rank_path: str | None,
                    convert: Callable[[tiktoken.Encoding, pa.Scalar], bytes]) -> DataFrame:
    """The columns ``keep`` of ``rows`` and the binary column ``out`` made from ``source``."""
    with open(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = rows.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            done, results, held = 0, [], 0
            for i, value in enumerate(batch.column(source), 1):
                results.append(convert(encoding, value))
                held += len(results[-1])
                if held >= RESULT_BYTES or i == batch.num_rows:
                    kept = [batch.column(name).slice(done, i - done) for name in keep]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(results, pa.binary())], [*keep, out])
                    done, results, held = i, [], 0

    types = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep]
    return rows.mapInArrow(run, ", ".join([*types, f"{out} binary"]))


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rank_path: str | None = None) -> DataFrame:
    """Per row: doc_id and ``tokens``, its ids as little-endian unsigned 32-bit integers.

    ``rank_path`` is read where the job is started; by default it is the
    multilingual rank file in the folder that TOKENIZER_DIR names.  A null or
    empty text has no tokens.  Null and repeated ids are kept as they are, an
    empty table gives an empty result, other columns are ignored.
    """
    def encode(encoding: tiktoken.Encoding, text: pa.Scalar) -> bytes:
        return encode_text(encoding, text.as_py() or "").astype("<u4").tobytes()

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return _with_converted(rows, "text", "tokens", ["doc_id"], rank_path, encode)


def decode_documents(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the raw bytes that the ids stand for.

    Null tokens give no bytes.
    """
    def decode(encoding: tiktoken.Encoding, tokens: pa.Scalar) -> bytes:
        return encoding.decode_bytes(np.frombuffer(tokens.as_py() or b"", "<u4").tolist())

    return _with_converted(encoded.select("doc_id", "tokens"), "tokens", "decoded", ["doc_id", "tokens"], rank_path, decode)

"""SentencePiece encoding that keeps where every piece came from, and decoding.

``encode_documents`` gives for each text the piece ids and the byte span of the original text
that each piece covers. The text is normalised through the model's compiled character map
(longest source string first), recording for each normalised byte its source offset; the
pieces, laid end to end over the normalised text, project to source spans through that
record. Pieces of one replaced character share its span; the space that the model puts
before a text has an empty span.

Defined results: a null text is treated as empty; an empty text has no pieces and decodes
to an empty text. Ids, spans and decoded texts depend on the row's own text alone.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themeweave.llm.piece_model import SPACE, SPACE_BYTES, WORD, PieceModel, WordCache, load_piece_model, model_path

MODEL = "piece_bpe_32k.model"
#: A text put before a word, so that the word is encoded as one that follows another.
LEAD = "x"

#: Texts whose pieces are sent on together.
TOGETHER = 256


class PieceEncoder:
    """Ids, source spans and decoded texts under one model.

    Where the model keeps spaces apart from words, a word's pieces don't depend on the words
    around it, so frequent words are looked up instead of encoded again.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self._lead = len(model.library.encode(LEAD))
        self._words = WordCache(self._encode_word, entries=100_000)

    def _encode_word(self, stretch: str) -> list[int]:
        return self.model.library.encode(LEAD + stretch)[self._lead :]

    def ids(self, text: str) -> list[int]:
        if not text or not self.model.by_word:
            return self.model.library.encode(text)
        stretches = WORD.findall(" " + text.replace(SPACE, " "))
        return list(chain.from_iterable(map(self._words.__getitem__, stretches)))

    def spans(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of the source text that each piece covers."""
        model = self.model
        if model.by_word and SPACE_BYTES not in text:
            # Only spaces change, each into one sign, and one more is put before the text.
            ends = np.cumsum(model.plain_sizes[ids], dtype=np.int32) - 1
            starts = np.maximum(ends - model.plain_sizes[ids], 0)
            complete = ends[-1] == len(text) if len(ids) else not text
        else:
            normal, origin = model.normalise(text)
            ends = np.cumsum(model.sizes[ids])
            complete = ends[-1] == len(normal) if len(ids) else not normal
            if complete:
                starts, ends = origin[ends - model.sizes[ids]], origin[ends]
        if not complete:
            raise ValueError("pieces do not add up to the normalised text")
        return starts.astype(np.int32), ends.astype(np.int32)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(load_piece_model(path))


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with ``pieces``, the ids and the byte spans of the source that they cover,
    beside their own columns; a column of that name is replaced."""
    path = model_path(tokenizer_dir, MODEL)
    own = documents.drop("pieces")
    text_at = own.columns.index("text")
    # Columns go by number on the way, so that any name will do.
    numbered = own.toDF(*map(str, range(len(own.columns))))
    lists = ["ids", "starts", "ends"]

    def encode(batches):
        encoder = load_encoder(path)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                found, offsets = [], [0]
                for text in part.column(text_at).to_pylist():
                    ids = np.array(encoder.ids(text or ""), np.int32)
                    found.append((ids, *encoder.spans((text or "").encode(), ids)))
                    offsets.append(offsets[-1] + len(ids))
                values = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(x), pa.int32())) for x in zip(*found)]
                pieces = pa.StructArray.from_arrays(values, lists)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], [*part.schema.names, "pieces"])

    pieces = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in lists])
    encoded = numbered.mapInArrow(encode, T.StructType([*numbered.schema.fields, T.StructField("pieces", pieces)]))
    return encoded.toDF(*own.columns, "pieces")


_DIGESTS = ["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"]


def piece_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number and digest of its ids, closed by the end id, the digest of the
    text they decode to, and how many bytes of the source the pieces cover.

    A text is encoded, traced back to its source and decoded before the next one is read.
    """
    path = model_path(tokenizer_dir, MODEL)

    def digest(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(path)
        library, rows = encoder.model.library, []
        for text in texts:
            plain = text.as_py() or ""
            ids = encoder.ids(plain)
            _, ends = encoder.spans(plain.encode(), np.array(ids, np.int32))
            ids.append(library.eos_id())
            listed = " ".join(map(encoder.model.numbers.__getitem__, ids))
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, library.decode(ids))]
            rows.append(dict(zip(_DIGESTS, [len(ids), *digests, int(ends[-1]) if len(ends) else 0])))
        return pa.array(rows, pa.struct(list(zip(_DIGESTS, [pa.int64(), pa.string(), pa.string(), pa.int64()]))))

    found = F.arrow_udf(digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")

"""Encode and decode DataFrame rows without a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm.bpe.decoder import Decoder
from shopstrata.llm.bpe.encoder import END_OF_TEXT, TEXT_SEPARATOR, Encoder
from shopstrata.llm.bpe.vocabulary import Vocabulary
from shopstrata.llm.columns import pack_columns
from shopstrata.llm.texts import iter_text_slices, to_utf8_bytes
from shopstrata.schema import extend_schema

_IDS_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class BpeTokenizer:
    """A BPE tokenizer for DataFrames.

    ``description`` is the tokenizer file's JSON. It is serialised with the job, so executors do not need the file.

    Text is encoded in chunks of ``chunk_bytes``, which bounds the encoder's memory without affecting the tokens.
    The file defines no decoder, so decoding returns the token strings joined by spaces. Set ``readable`` to return
    the normalised words instead.
    """

    description: str
    readable: bool = False
    chunk_bytes: int = 2 << 20

    @classmethod
    def from_file(cls, path: str, **kwargs) -> "BpeTokenizer":
        """Load and validate a tokenizer file, so that an unsupported one fails on the driver rather than in a task."""
        description = Path(path).read_text(encoding="utf-8")
        Vocabulary(description)
        return cls(description, **kwargs)

    def encode(self, docs_df: DataFrame, decoded: bool = False) -> DataFrame:
        """Add the ``token_ids`` of each full ``text`` and, optionally, their ``decoded`` text in the same pass.

        Null and blank texts produce no tokens. Special tokens are never added, but any in the text map to their ids.
        Rows are encoded independently, and existing columns with the output names are replaced.
        """
        output_columns = (
            {"token_ids": "array<int>", "decoded": "string"}
            if decoded
            else {"token_ids": "array<int>"}
        )
        packed_df = docs_df.select(pack_columns(docs_df.drop(*output_columns).columns))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = Vocabulary(self.description)
            encoder = Encoder(vocabulary)
            decoder = Decoder(vocabulary.spellings(self.readable)) if decoded else None
            for batch in batches:
                start = 0
                for texts in iter_text_slices(
                    batch["row"].field("text"), self.chunk_bytes
                ):
                    ids = self._encoded(encoder, texts)
                    sub_batch = batch.slice(start, len(texts)).append_column(
                        "token_ids", ids
                    )
                    yield (
                        sub_batch.append_column("decoded", _decode_batch(decoder, ids))
                        if decoder
                        else sub_batch
                    )
                    start += len(texts)

        output_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in output_columns.items()
        )
        return packed_df.mapInArrow(
            encode_batches, extend_schema(packed_df.schema, output_ddl)
        ).select("row.*", *output_columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. Null or unknown ids are skipped; null arrays give ``''``."""
        df = df.select(pack_columns(df.drop("decoded").columns))

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = Decoder(Vocabulary(self.description).spellings(self.readable))
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    sub_batch = batch.slice(start, _ROWS_PER_BATCH)
                    yield sub_batch.append_column(
                        "decoded",
                        _decode_batch(decoder, sub_batch["row"].field("token_ids")),
                    )

        return df.mapInArrow(
            decode_batches, extend_schema(df.schema, "decoded string")
        ).select("row.*", "decoded")

    def _encoded(self, encoder: Encoder, texts: pa.Array) -> pa.ListArray:
        stream = TEXT_SEPARATOR.join([*to_utf8_bytes(texts), b""])
        chunk_size = self.chunk_bytes
        ids = np.concatenate(
            [
                encoder.feed(stream[start : start + chunk_size])
                for start in range(0, len(stream), chunk_size)
            ]
        )
        separator_indices = np.flatnonzero(ids == END_OF_TEXT)
        offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))


def _decode_batch(decoder: Decoder, id_lists: pa.Array) -> pa.Array:
    texts = []
    for row in id_lists:
        ids = row.values.drop_null().to_numpy() if row.is_valid else ()
        parts = [
            decoder.feed(ids[start : start + _IDS_PER_BATCH])
            for start in range(0, len(ids), _IDS_PER_BATCH)
        ]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())

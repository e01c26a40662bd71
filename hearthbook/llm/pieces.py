"""Shuffle-free SentencePiece encoding and decoding, using a model compiled into a `Transducer`."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.arrays import with_arrow_columns
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.piece_model import PieceModel
from hearthbook.llm.transducer import Transducer
from hearthbook.llm.vocabularies import PIECE_MODEL, get_tokenizer_path


class PieceCodec:
    """Compiles and broadcasts the SentencePiece model at `path` (default: the model in TOKENIZER_DIR)."""

    def __init__(self, spark: SparkSession, path: str | Path | None = None) -> None:
        model = PieceModel.parse(
            Path(path or get_tokenizer_path(PIECE_MODEL)).read_bytes()
        )
        self._transducer = spark.sparkContext.broadcast(Transducer(model))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text in full, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to it).

        The ids match SentencePiece's output. With byte fallback enabled and no character map or whitespace collapsing,
        the round trip fails only for texts containing the whitespace marker U+2581, which decodes to a space.

        Null or empty texts produce no ids. Duplicate rows get identical ids, and empty input gives empty output. Other
        columns pass through unless they share a name with an output column.
        """
        transducer = self._transducer

        def encode_batch(texts: pa.Array) -> dict:
            ids = transducer.value.encode(texts)
            round_trip = pc.equal(transducer.value.decode(ids), texts)
            return {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids),
                "round_trip": round_trip,
            }

        return with_arrow_columns(
            docs,
            encode_batch,
            "token_ids array<int>, n_tokens long, round_trip boolean",
            [text_or_empty()],
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `text` column.

        Null or empty arrays decode to an empty string. Control ids are skipped, out-of-vocabulary ids decode to the
        model's unknown symbol, and invalid UTF-8 becomes U+FFFD. Rows and other columns are handled as in `encode`.
        """
        transducer = self._transducer
        ids = F.col("token_ids").cast("array<long>")
        return with_arrow_columns(
            df,
            lambda id_lists: {"text": transducer.value.decode(id_lists)},
            "text string",
            [ids],
        )

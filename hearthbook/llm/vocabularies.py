"""Public tokenizer files, read once and sent to the executors as bytes."""

import base64
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

from hearthbook.errors import ConfigError
from hearthbook.llm.words import TokenCache

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE uses to split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(filename: str) -> Path:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {filename}, or pass the file's path"
        )
    return Path(os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a SentencePiece `.model` or a `.tiktoken` file. Each worker builds its tokenizer on first use."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        if (suffix := Path(path).suffix) not in (".model", ".tiktoken"):
            raise ConfigError(f"{path} is neither a .model nor a .tiktoken file")
        return cls(suffix, Path(path).read_bytes())

    @cached_property
    def tokenizer(self) -> tuple[TokenCache, np.ndarray]:
        """A cached word encoder and a mask of the ids that represent raw bytes rather than whole characters.

        Each word is encoded as if preceded by a space.
        """
        if self.suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return TokenCache(partial(model.encode, num_threads=1)), np.array(
                [*map(model.is_byte, range(len(model)))]
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        is_byte_token = np.zeros(encoding.n_vocab, bool)
        is_byte_token[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return (
            TokenCache(
                lambda words: [encoding.encode_ordinary(f" {word}") for word in words]
            ),
            is_byte_token,
        )

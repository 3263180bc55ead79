"""Locate and load tokenizer files, and split texts at pre-tokenisation boundaries."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from feira.llm.arrays import to_binary_array, to_ragged_bytes, split_before

_PROBE_TEXT = "One  two,\n\nthree's 45\tcafé \n six"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def split_word_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a character known not to be whitespace."""
    data, offsets = to_ragged_bytes(texts)
    follows_non_whitespace = np.zeros(len(data), bool)
    follows_non_whitespace[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_non_whitespace[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return split_before(
        data, offsets, follows_non_whitespace & ((data == 0x20) | (data == 0x0A))
    )


def join_word_chunks(chunks: pa.Array) -> pa.Array:
    """Concatenate adjacent chunks, in order, wherever ``split_word_chunks`` would split them again."""
    data, offsets = to_ragged_bytes(chunks)
    split_offsets = to_ragged_bytes(
        split_word_chunks(to_binary_array(data, offsets[[0, -1]]))[0]
    )[1]
    return to_binary_array(
        data, np.setdiff1d(offsets, split_offsets[1:-1], assume_unique=True)
    )


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Its output must be unaffected by ``split_word_chunks``."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    chunks = (
        split_word_chunks(pa.array([_PROBE_TEXT]))[0]
        .cast(pa.large_string())
        .to_pylist()
    )
    chunked_ids = [
        token_id
        for chunk in chunks
        for token_id in tokenizer.encode(chunk, add_special_tokens=False).ids
    ]
    if chunked_ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError(
            f"The tokenizer in {path} does not encode words independently of each other."
        )
    return tokenizer


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or ``None`` unless tokens reproduce any text byte for byte."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    preserves_text = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    has_no_affixes = isinstance(model, BPE) and not (
        model.end_of_word_suffix or model.continuing_subword_prefix
    )
    strips_whitespace = any(
        token.lstrip or token.rstrip for token in added_tokens.values()
    )
    if strips_whitespace or not (
        preserves_text
        and has_no_affixes
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths

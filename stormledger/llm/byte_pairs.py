"""Fast, corpus-scale tokenization from a Hugging Face ``tokenizers`` file."""

import json
import string
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from stormledger.llm.batches import WordEncoder

# The regex that the byte-level pre-tokenizer uses to split text.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# End of Latin, Greek and Cyrillic. Beyond this, matches depend on the engine's Unicode version.
_STABLE_SCRIPTS_END = "\u0530"
_MAX_FAST_PATH_WORD_LENGTH = 200


def build_word_encoder(tokenizer_json: str) -> WordEncoder:
    """Build an encoder whose IDs match ``Tokenizer.encode(text, add_special_tokens=False)``.

    For plain byte-level BPE, texts are split into words at guaranteed pre-tokenizer boundaries and
    each distinct word is encoded once. All other tokenizers receive whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _is_plain_byte_level(config):
        return WordEncoder(encode, np.zeros((256, 256), bool))
    added_tokens = [token["content"] for token in config["added_tokens"]]
    added_first_chars = {token[0] for token in added_tokens}
    encode_fast = _build_rank_encoder(config["model"]["vocab"], added_tokens)

    def encode_word(word: str) -> list[int]:
        is_eligible = (
            len(word) <= _MAX_FAST_PATH_WORD_LENGTH and max(word) < _STABLE_SCRIPTS_END
        )
        return (
            encode_fast(word)
            if is_eligible and added_first_chars.isdisjoint(word)
            else encode(word)
        )

    return WordEncoder(encode_word, _build_word_boundary_table(added_tokens))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_rank_encoder(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> Callable[[str], list[int]]:
    """Build an equivalent tiktoken encoder, avoiding costly offset tracking in ``tokenizers``."""
    # In the vocabulary, printable non-space bytes map to themselves and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _build_word_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split.

    Apart from added tokens, no token spans a visible character followed by whitespace, or a letter
    followed by punctuation.
    """
    letters = string.ascii_letters.encode()
    punctuation = string.punctuation.encode()
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_([*letters, *punctuation, *string.digits.encode()], [*b" \t\r\n"])
    ] = True
    is_boundary[np.ix_([*letters], [*punctuation])] = True
    for token in added_tokens:
        token_bytes = [*token.encode()]
        is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary

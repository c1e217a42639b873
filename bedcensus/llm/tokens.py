"""Encode text as little-endian uint32 token IDs using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from functools import cache

from tokenizers import Tokenizer

from bedcensus.llm.tasks import CachedWordEncoder

ID_BYTES = 4
_PROBE_TEXT = "  It's a\tTest,\n\nof 12  words:\r\nÉté é ́ ΟΣ\x0b(x) \x0c"


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def text_encoder(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token IDs, without adding special tokens.

    The file is loaded once per process. If the tokenizer discards whitespace, a word's IDs do not depend on its
    context and are cached per distinct word, which is much faster.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    word_encoder = CachedWordEncoder(encode, capacity=1_000_000)
    return (
        word_encoder
        if word_encoder(_PROBE_TEXT.encode()) == encode(_PROBE_TEXT)
        else lambda text: encode(text.decode(errors="replace"))
    )

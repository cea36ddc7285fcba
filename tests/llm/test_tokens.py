"""Looking up words gives the ids that the library gives for the whole text."""

import random
import struct

from tokenizers import Tokenizer

from ledgerline.llm.documents import tokenizer_path
from ledgerline.llm.tokens import tokenizer_encoder


def test_any_mix_of_white_space_marks_and_letters_is_encoded_like_the_whole_text():
    path = tokenizer_path("byte_bpe_50k.json")
    whole, encoder, rng = Tokenizer.from_file(path), tokenizer_encoder(path), random.Random(1)
    whole.encode_special_tokens = True
    parts = [" ", " ", "\n", "\n", "\t", "\r", "　", "a", "bc", ".", "'s", "1", "é", "語", "<|endoftext|>", "x" * 70]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        ids = encoder.encode([text])[0]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole.encode(text, add_special_tokens=False).ids, text

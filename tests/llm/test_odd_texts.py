"""Texts that are hard on patterns: very long runs and letters of odd length."""

import os
import random
import re

import pytest

from stratum.llm import byte_bpe, sanitise, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def test_long_white_space_is_encoded_as_in_whole_texts():
    whole = byte_bpe.ByteBPE(RANKS)
    parted = byte_bpe.ByteBPE(RANKS, leaf_chars=6, long_space=3)
    rnd = random.Random(1)
    for _ in range(400):
        text = "".join(rnd.choice(["a", "b1", "'s", "é", ".", " ", "  ", "\n", "\t  ", "　", " " * 9]) for _ in range(rnd.randint(0, 25)))
        assert parted.encode(text).tolist() == whole.encode(text).tolist()


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n " * 500_000 + "b", "x" * 1_000_000, "7" * 1_000_000])
def test_a_million_characters_of_one_kind(text):
    codec = byte_bpe.ByteBPE(RANKS)
    assert codec.decode(codec.encode(text)) == text.encode()
    assert sanitise.personal_spans(text) == []


def test_personal_data_in_long_runs():
    for text in ("1." * 500_000, "a" * 500_000 + "@" * 500_000, "+1" + "(" * 1_000_000, "a@b." * 250_000, "12 " * 300_000):
        sanitise.personal_spans(text)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def test_personal_data_equals_the_plain_patterns():
    rnd = random.Random(2)
    parts = ["a", "B.", "@", "@b.c", "-", "_", "%", "+1", "1", "25", "256.", "10.0.0.1", ".", "(", ") ", " ", "4111 1111 1111 1111", "é", "x@y.zz"]
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 12)))
        want = [("email", *m.span()) for m in EMAIL.finditer(text)]
        want += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
        want += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
        assert sanitise.personal_spans(text) == want


def test_a_letter_that_grows_in_lower_case_changes_no_other_word():
    model = toxicity.ToxicityModel(-10.0, {"zog": 20.0})  # a made-up insult
    score, sentences = toxicity.score_text("İ said. You ZOG there.", model)
    assert score > 0.9 and [(s["start"], s["end"]) for s in sentences] == [(7, 21)]

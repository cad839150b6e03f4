"""Ids that are put together from pieces equal those of the whole text."""

import random
from types import SimpleNamespace

import numpy as np
import pytest

from tokenizers import Tokenizer

from lodestone.llm.encoder import Encoder, load_definition, tokenizer_path

# Characters that meet in unusual ways: apostrophes, combining marks, letters that change
# their length in lower case, scripts without spaces. The texts are made up from them.
PARTS = [*"aBsStTlLreRE'  \n\n..,_-<=|>19éÉİıßΣσάЯё²½Ⅷ中文กำ̸́̇Å¨`~ªº…’한ŉ🙂\t\xa0\x1c", "'s", "'LL", " '", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    pick = random.Random(7)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(1, 14))) for _ in range(20_000)]
    encoder = Encoder(load_definition(tokenizer_path(name)), cache_words=5_000)
    whole = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(texts, add_special_tokens=False)
    found = [ids for at in range(0, len(texts), 1_000) for ids in encoder.encode(texts[at : at + 1_000])]
    assert found == [np.array(x.ids, "<u4").tobytes() for x in whole]
    assert encoder.encode([None, ""]) == [b"", b""]


@pytest.mark.parametrize("name, marker", [("word_bpe_49k.json", 49407), ("byte_bpe_50k.json", 50256)])
def test_added_tokens_keep_their_id(name, marker):
    ids = np.frombuffer(Encoder(load_definition(tokenizer_path(name))).encode(["see <|endoftext|> here"])[0], "<u4")
    assert marker in ids


def test_recurring_words_stay_known():
    encoder = Encoder(load_definition(tokenizer_path("word_bpe_49k.json")), cache_words=100)
    for k in range(20):
        encoder.encode(["the usual words " + " ".join(f"x{k}y{i}" for i in range(30))])
        assert k == 0 or " usual" in encoder.again
        assert len(encoder.known) <= 100 + 70
    assert " usual" in encoder.known


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_as_if_alone(name):
    pick = random.Random(11)
    letters = "abcXYZ019éÉİıßΣσЯё²½Ⅷ中文กŉªºﬁǅ한"
    words = [" " + "".join(pick.choices(letters, k=pick.randint(1, 9))) for _ in range(5_000)]
    encoder = Encoder(load_definition(tokenizer_path(name)))
    encoder._learn(sorted(set(words)))
    alone = encoder.tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert [encoder.known[w] for w in words] == [np.array(x.ids, "<u4").tobytes() for x in alone]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_need_no_record_of_positions(name):
    words = [" plain", " Größe", " слово", " ΣΟΦΟΣ", " 中文"]
    encoder = Encoder(load_definition(tokenizer_path(name)))
    full = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(normalizer=full.normalizer, pre_tokenizer=full.pre_tokenizer, model=full.model)
    encoder._learn(words)
    assert [encoder.known[w] for w in words] == [np.array(full.encode(w).ids, "<u4").tobytes() for w in words]

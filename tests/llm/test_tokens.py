"""Token ids of column encoding equal those of the tokenizer over each whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quotelens.llm.tokens import Encoder, tokenizer_text


def check_ids(file_name, keeps_spaces, texts):
    from tokenizers import Tokenizer

    definition = tokenizer_text(file_name)
    reference = Tokenizer.from_str(definition)
    ids, counts = Encoder(definition, keeps_spaces).encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [reference.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("file_name, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_letters_that_normalizing_splits(file_name, keeps_spaces):
    words = ["İzmir", "क़लम", "বাড়ি", "ড়ক", "ਸ਼ਹ", "ଡ଼କ", "གྷཀ", "שׁלום", "H̱ayim"]
    check_ids(file_name, keeps_spaces, [*words, *(f"see {w} now" for w in words), *(f"{w[0]}! {w[:2]}, x" for w in words)])


@pytest.mark.parametrize("file_name, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_quoted_added_tokens(file_name, keeps_spaces):
    # Made-up texts that quote a tokenizer's markers.
    check_ids(file_name, keeps_spaces, ["see <|endoftext|> now", "<|endoftext|>", "a<|startoftext|>b <|endoftext|", "SEE <|ENDOFTEXT|> NOW", "plain"])


@pytest.mark.parametrize("file_name, keeps_spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_many_new_words_are_learned_in_portions(file_name, keeps_spaces, monkeypatch):
    # Made-up words: numbers spelled in letters, some of them not ASCII.
    words = ["".join("abcdéfghiж"[int(d)] for d in str(i)) for i in range(50_000)]
    portions, learn = [], Encoder._learn
    monkeypatch.setattr(Encoder, "_learn", lambda self, pieces: portions.append(len(pieces)) or learn(self, pieces))
    check_ids(file_name, keeps_spaces, [" ".join(words[i : i + 5000]) for i in range(0, len(words), 5000)])
    assert sum(portions) >= len(words) and max(portions) <= 20_000

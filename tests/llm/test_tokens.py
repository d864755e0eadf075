import os

import numpy as np
import pyarrow as pa

from shopflow.llm import tokens

# Made up: words with punctuation in and behind them, and the tokenizer's own marker.
TEXTS = ["it's, dogs' 3.14. (see) rock'n'roll'!? x». Été, été. é. a!!́ b. c. ...", "a<|endoftext|>. <|endoftext|>, b<|endoftext|>",
         "...", "?", None, "", "end.", "!!", "x' s x's. x'.s 's. A., a.,b,. 你好, n°. Σ. xΣ, 1²."]


def encoder() -> tokens.Encoder:
    return tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_are_those_of_the_whole_text():
    own = encoder()
    ids, count = own.encode(pa.array(TEXTS))
    expected = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [part.tolist() for part in np.split(ids, np.cumsum(count)[:-1])] == expected


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    own = encoder()
    own.encode(pa.array(["house house, house. house!", "house? (house house..."]))
    # "house", "(house" and the five kinds of punctuation.
    assert len(own.known) == 7

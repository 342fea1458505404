import sys

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowferry.llm.words import bare_words, dictionary_encode_words

# The last three fragments are deliberately invalid UTF-8.
FRAGMENTS = [
    *(character.encode() for character in "aZ_7 \n.\x00éßİΣ—\u00a0\u0301日😀"),
    b"\xc3",
    b"\x80",
    b"\xff",
]


def decode_words(texts):
    encoded = dictionary_encode_words(texts)
    assert len(encoded.distinct.unique()) == len(encoded.distinct)
    decoded = encoded.distinct.take(encoded.index).to_pylist()
    return [
        decoded[start:stop] for start, stop in zip(encoded.offsets, encoded.offsets[1:])
    ]


def test_casefolds_and_strips_punctuation_in_unicode_text():
    texts = pa.array(["Straße—STRASSE, «Ça»".encode(), b"", b" ?! ", b"x_1"])
    assert decode_words(texts) == [["strasse", "strasse", "ça"], [], [], ["x_1"]]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join), max_size=6
    )
)
@example([])
@example(["".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore")])
def test_batch_tokenization_matches_per_text_tokenization(texts):
    assert decode_words(pa.array([b"before", *texts], pa.binary())[1:]) == list(
        map(bare_words, texts)
    )

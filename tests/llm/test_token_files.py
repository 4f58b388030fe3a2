import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardledger.llm.bpe import Encoder
from cardledger.llm.huffman import Code, code_lengths
from cardledger.llm.token_files import read_token_files, write_token_files

ODD = [None, "", " ", "  a  b\n c \n\n  d", "it's  we're\t'seen", "é é　日本語 ab12", "x" * 300 + " y", "a <|endoftext|>  b", "\x1c a\x85 b"]


def test_files_hold_the_library_ids_in_order(spark, documents, folder, tokenizer):
    rows = [(7, "one two"), (None, "no id"), (3, "copy"), (3, "copy"), *((100 - i, t) for i, t in enumerate(ODD))]
    manifest = write_token_files(documents(rows), folder, tokenizer, end_id=2, block_ids=20, files=3)
    got = sorted(read_token_files(spark, manifest).collect(), key=lambda r: r["start"])
    lib, at = Tokenizer.from_file(tokenizer), 0
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    texts = {i: t for i, t in rows}
    for r in got:
        want = lib.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (at, len(want), want)
        at += len(want)


def test_empty_table(spark, documents, folder, tokenizer):
    manifest = write_token_files(documents([]), folder, tokenizer)
    assert manifest.count() == 0 and read_token_files(spark, manifest).count() == 0


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab Zé .,'1\n\t　—日\xa0"), max_size=30), max_size=5))
def test_pieces_encode_like_whole_texts(tokenizer, texts):
    enc = Encoder(tokenizer, slots=64)
    ids, n = enc.encode(pa.array(texts, pa.string()))
    want = [enc.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert n.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
    assert enc.count(pa.array(texts, pa.string())).tolist() == n.tolist()


def test_counting_remembers_more_pieces_than_encoding(tokenizer):
    class Listening:
        """Notes how many texts the tokenizer is asked for."""

        def __init__(self, own):
            self.own, self.asked = own, 0

        def encode_batch_fast(self, texts, **options):
            self.asked += len(texts)
            return self.own.encode_batch_fast(texts, **options)

    enc = Encoder(tokenizer, slots=1024)
    enc.tokenizer = heard = Listening(enc.tokenizer)
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}q" for i in range(2000)]
    texts = pa.array([*(" ".join(words[k:k + 100]) for k in range(0, 2000, 100)), None, ""])
    want = [len(heard.own.encode(t or "", add_special_tokens=False).ids) for t in texts.to_pylist()]
    assert enc.count(texts).tolist() == want and heard.asked == 2000
    assert enc.count(texts).tolist() == want and heard.asked < 3000
    assert enc.encode(texts)[1].tolist() == want


def test_code_is_limited_and_reversible():
    rng = np.random.default_rng(0)
    counts = np.array([2**k for k in range(30)] + [0, 5])
    lengths = code_lengths(counts, 8)
    assert lengths.max() <= 8 and lengths[30] == 0 and sum(2.0**-int(x) for x in lengths if x) <= 1
    ids = rng.choice(np.flatnonzero(counts), 5000)
    code = Code(lengths)
    stream, offsets = code.pack(ids)
    assert (code.unpack(stream, offsets, len(ids)) == ids).all()
    assert code_lengths(np.array([0, 9]), 4).tolist() == [0, 1]

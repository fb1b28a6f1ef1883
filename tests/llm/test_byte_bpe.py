import base64
import os
import random

import tiktoken

from parcelwatch.llm.byte_bpe import decode_ids, encode_texts
from tests.llm import rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_tokens_as_the_public_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    letters = "ab 's't're ve'm'll'd S'RE12½\n\t   　é漢字😀!?--''  \x85\x1c"
    odd = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    odd += ["a" * 3000, "''''s", "don't we'll've", "<|endoftext|>", "x" + " " * 500 + "y"]
    docs = rows.mixed(spark).union(rows.documents(spark, [(1000 + i, t, None, None) for i, t in enumerate(odd)]))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = decode_ids(encode_texts(docs, path), path).collect()
    assert len(found) == docs.count()
    for r in found:
        raw = texts[r.doc_id].encode()
        assert list(r.ids) == public.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == raw
        ends = [*r.offsets[1:], len(raw)]
        assert all(raw[a:b] == public.decode_single_token_bytes(t) for t, a, b in zip(r.ids, r.offsets, ends))
    assert encode_texts(rows.documents(spark, []), path).collect() == []

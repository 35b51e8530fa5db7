"""Token alignment against a plain version that walks through each text's tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tributary.llm.token_alignment import PairHash, align_tokens, byte_letters

#: Texts made up for this test.
TEXTS = ["The quick brown fox", "the  quick\n\n  brown\tfox ", "naïve café — 漢字とかな", "a", " ", "   ", "", None, "x ▁ y",
         "end <|endoftext|> of <s> text", "wide　 space  here", "tail \n", "1234567 12,345.67 don't", "zero\x00byte",
         "The quick brown fox", "Ünïcödé " * 40, "fox fox fox jumps", "é \U0001F600 emoji"]


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    letters = byte_letters()

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    groups = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        found = []
        if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b):
            ends = []
            for tokens in (a, b):
                at, out = 0, {}
                for i, x in tokens:
                    at += len(x)
                    out[at] = i
                ends.append(out)
            group = ([], [])
            for at in range(1, len(whole) + 1):
                for side in (0, 1):
                    if at in ends[side]:
                        group[side].append(ends[side][at])
                if at in ends[0] and at in ends[1]:
                    found.append(group)
                    group = ([], [])
        groups.append(found)
    links = [[(a, b) for g in found for a in g[0] for b in g[1]] for found in groups]
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = []
    for i, (found, pairs) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        rows.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(pairs),
                     sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs),
                     hashlib.sha256(spelled.encode()).hexdigest() if found else ""))
    return rows


@pytest.mark.parametrize("most_pairs", [6_000_000, 40])
def test_alignment_equals_plain_version(spark, most_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    got = align_tokens(docs.repartition(3), *files(), most_pairs=most_pairs).collect()
    assert sorted(map(tuple, got)) == expected(TEXTS)


def test_alignment_of_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id")
    texts = [r.text for r in docs.collect()]
    got = sorted(map(tuple, align_tokens(docs, *files()).collect()))
    assert [r[1:] for r in got] == [r[1:] for r in expected(texts)]


def test_alignment_of_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).collect() == []


def test_pair_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 50, 20_000))
    assert sorted(PairHash(keys)(keys).tolist()) == list(range(len(keys)))

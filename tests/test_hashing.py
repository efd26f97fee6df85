import random

import numpy as np
import pyarrow as pa

from streamlearn.functions.hashing import buckets, hashed_counts_arrow, murmur3_32


def plain_murmur3(data: bytes, seed: int = 0) -> int:
    """Plain MurmurHash3 x86_32, written from the published algorithm, for comparison."""
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    def mix(k):
        return (rotl((k * 0xCC9E2D51) & mask, 15) * 0x1B873593) & mask

    h = seed
    n = len(data)
    aligned = n - n % 4
    for i in range(0, aligned, 4):
        h = (rotl(h ^ mix(int.from_bytes(data[i:i + 4], "little")), 13) * 5 + 0xE6546B64) & mask
    if n % 4:
        h ^= mix(int.from_bytes(data[aligned:], "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_matches_plain_implementation_on_random_words():
    rng = random.Random(7)
    alphabet = "abcxyz_09éü日本İ"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    got = murmur3_32(pa.array(words))
    expected = np.array([plain_murmur3(w.encode("utf-8")) for w in words], dtype=np.int32)
    assert (got == expected).all()


def test_known_bucket():
    assert int(buckets(murmur3_32(pa.array(["hello"])), 1 << 20)[0]) == 784967


def test_counts_per_row_and_empty_rows():
    words = pa.array([["hello", "ab", "hello"], [], None, ["ab"]], type=pa.list_(pa.string()))
    maps = hashed_counts_arrow(words, 1 << 20).to_pylist()
    assert dict(maps[0]) == {784967: 2.0, int(buckets(murmur3_32(pa.array(["ab"])), 1 << 20)[0]): 1.0}
    assert maps[1] == [] and maps[2] == []
    assert len(maps[3]) == 1


def test_normalized_rows_have_unit_length():
    words = pa.array([["aa", "bb", "aa"], ["cc"]], type=pa.list_(pa.string()))
    maps = hashed_counts_arrow(words, 1 << 10, normalize=True).to_pylist()
    for m in maps:
        assert abs(sum(v * v for _, v in m) - 1.0) < 1e-12

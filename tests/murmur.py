"""Independent pure-Python MurmurHash3 (x86, 32-bit) for checking hashed term buckets."""

M = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M


def _mix_k1(k1):
    k1 = (k1 * 0xCC9E2D51) & M
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & M


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & M


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & M
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & M
    h1 ^= h1 >> 16
    return h1


def _signed(x):
    return x - (1 << 32) if x & 0x80000000 else x


def _body(data: bytes, seed: int) -> int:
    h1 = seed & M
    for i in range(0, len(data) - len(data) % 4, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    return h1


def murmur3_standard(data: bytes, seed: int = 42) -> int:
    """The standard algorithm: tail bytes form one little-endian word."""
    h1 = _body(data, seed)
    tail = data[len(data) - len(data) % 4:]
    if tail:
        h1 ^= _mix_k1(int.from_bytes(tail, "little"))
    return _signed(_fmix(h1, len(data)))


def murmur3_bytewise_tail(data: bytes, seed: int = 42) -> int:
    """The older variant: each tail byte, sign-extended, is mixed in as a whole word."""
    h1 = _body(data, seed)
    for b in data[len(data) - len(data) % 4:]:
        h1 = _mix_h1(h1, _mix_k1((b - 256 if b > 127 else b) & M))
    return _signed(_fmix(h1, len(data)))


def bucket(h: int, n: int) -> int:
    return h % n

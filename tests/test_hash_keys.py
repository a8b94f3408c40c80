"""The technology key checked against an independent statement of its hash."""

import pytest

from fibrelake.plans import gold

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1):
    k1 = (k1 * 0xCC9E2D51) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & MASK


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    return h1 ^ (h1 >> 16)


def murmur3_bytes(data: bytes, seed: int) -> int:
    """32-bit Murmur3 where each byte past the last full block is mixed on its own."""
    h1 = seed & MASK
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i:i + 4], "little")))
    for b in data[full:]:
        signed = b - 256 if b >= 128 else b
        h1 = _mix_h1(h1, _mix_k1(signed & MASK))
    h = _fmix(h1, len(data))
    return h - (1 << 32) if h >= (1 << 31) else h


def technology_key(*values):
    h = 42
    for v in values:
        if v is not None:
            h = murmur3_bytes(v.encode("utf-8"), h)
    return h if h == -(1 << 31) else abs(h)


def test_pinned_keys():
    assert technology_key("FTTH", "Fibra", "Alta") == 324795658
    assert technology_key("ADSL", "Cabo", "Baixa") == 1363189455
    assert technology_key("FTTH", "Fibra", "Baixa") == 187595823
    assert technology_key("ADSL", "Cabo", "Alta") == 297576061


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_every_technology_key(spark, request, folder):
    rows = gold.run_dim_tecnologia(spark, request.getfixturevalue(folder)).collect()
    assert rows
    for r in rows:
        assert r.sk_tecnologia == technology_key(r.tecnologia, r.meio_de_acesso, r.faixa_velocidade)

"""MurmurHash3 x86-32 bucket of a term, as DuckDB SQL, for expected-result queries.

This computes the same bucket as ``HashingTF``: the 32-bit MurmurHash3
(x86 variant, seed 42) of the term's bytes, read as a signed integer, modulo
the width and made non-negative.  Terms here are lower-case ASCII, so each
character is one byte.  Each step of the hash is its own CTE column, so no
sub-expression is repeated.
"""

from __future__ import annotations

_M32 = "4294967296"
# MurmurHash3 x86-32 constants: block multipliers c1 and c2, the h update
# constant, and the two finalizer multipliers.
_C1, _C2, _N, _F1, _F2 = 3432918353, 461845907, 3864292196, 2246822507, 3266489909
HASH_SEED = 42


def _mul(a: str, c: int) -> str:
    return f"(({a})::HUGEINT * {c} % {_M32})::BIGINT"


def _rotl(a: str, r: int) -> str:
    return f"((({a}) << {r}) % {_M32} | (({a}) >> {32 - r}))"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


def _mix_h(h: str, k: str) -> str:
    return f"(({_rotl(f'xor({h}, {k})', 13)})::HUGEINT * 5 + {_N}) % {_M32}"


def _byte(pos: str) -> str:
    return f"unicode(substr(term, {pos}, 1))::BIGINT"


def term_bucket_sql(terms_sql: str, width: int = 250) -> str:
    """SQL giving (term, bucket) for the distinct ``term`` column of ``terms_sql``."""
    block = " + ".join(f"{_byte(f'4 * j + {i + 1}')} * {256 ** i}" for i in range(4))
    tail = " + ".join(
        f"CASE WHEN strlen(term) % 4 > {i} "
        f"THEN {_byte(f'strlen(term) - strlen(term) % 4 + {i + 1}')} * {256 ** i} ELSE 0 END"
        for i in range(3)
    )
    return f"""
WITH t0 AS ({terms_sql}),
t1 AS (SELECT term, strlen(term)::BIGINT AS n, {tail} AS k_tail,
              list_transform(range(0, strlen(term) // 4), lambda j: {block}) AS blocks FROM t0),
t2 AS (SELECT term, n, k_tail,
              list_reduce(list_prepend({HASH_SEED}::BIGINT, blocks),
                          lambda acc, k: ({_mix_h('acc', _mix_k('k'))})::BIGINT) AS h FROM t1),
t3 AS (SELECT term, xor(xor(h, {_mix_k('k_tail')}), n) AS h FROM t2),
t4 AS (SELECT term, xor(h, h >> 16) AS h FROM t3),
t5 AS (SELECT term, {_mul('h', _F1)} AS h FROM t4),
t6 AS (SELECT term, xor(h, h >> 13) AS h FROM t5),
t7 AS (SELECT term, {_mul('h', _F2)} AS h FROM t6),
t8 AS (SELECT term, xor(h, h >> 16) AS h FROM t7)
SELECT term, (((CASE WHEN h >= 2147483648 THEN h - {_M32} ELSE h END) % {width} + {width}) % {width})::INTEGER
       AS bucket
FROM t8
"""

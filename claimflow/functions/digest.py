"""MD4 message digest (RFC 1320) as a vectorised Arrow UDF.

Transaction ids are the lower-case hex MD4 of the prefix-stripped claim id.
Neither Spark, the JVM's default providers nor Python's ``hashlib`` offer MD4,
so this module carries a small NumPy kernel.  It hashes a whole Arrow batch at
once: values are grouped by their padded block count, laid out as one
``uint32`` matrix per group, and the 48 MD4 steps run column-wise over all
rows of the group.  The digest is an identifier, not a security measure.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 1320 initial state (A, B, C, D) and the round-2 and round-3 additive constants.
_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ROUND2 = np.uint32(0x5A827999)
_ROUND3 = np.uint32(0x6ED9EBA1)
# Message-word order and left-rotation amounts of the three rounds (RFC 1320, section 3.4).
_ORDER1 = list(range(16))
_ORDER2 = [0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15]
_ORDER3 = [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15]
_SHIFT1 = [3, 7, 11, 19]
_SHIFT2 = [3, 5, 9, 13]
_SHIFT3 = [3, 9, 11, 15]

_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << np.uint32(s)) | (x >> np.uint32(32 - s))


def _compress(state: list[np.ndarray], words: np.ndarray) -> None:
    """Run one 64-byte block (``words``: rows x 16 uint32) into ``state`` in place."""
    a, b, c, d = state
    x = [np.ascontiguousarray(words[:, i]) for i in range(16)]
    for i, k in enumerate(_ORDER1):
        s = _SHIFT1[i % 4]
        f = (b & c) | (~b & d)
        a, b, c, d = d, _rotl(a + f + x[k], s), b, c
    for i, k in enumerate(_ORDER2):
        s = _SHIFT2[i % 4]
        g = (b & c) | (b & d) | (c & d)
        a, b, c, d = d, _rotl(a + g + x[k] + _ROUND2, s), b, c
    for i, k in enumerate(_ORDER3):
        s = _SHIFT3[i % 4]
        h = b ^ c ^ d
        a, b, c, d = d, _rotl(a + h + x[k] + _ROUND3, s), b, c
    state[0] += a
    state[1] += b
    state[2] += c
    state[3] += d


def md4_digests(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """MD4 of each byte string ``data[starts[i]:starts[i] + lengths[i]]``, as an (n, 16) uint8 array."""
    n = len(starts)
    out = np.empty((n, 4), dtype=np.uint32)
    if n == 0:
        return out.view(np.uint8).reshape(0, 16)
    lengths = lengths.astype(np.int64)
    starts = starts.astype(np.int64)
    blocks = (lengths + 8) // 64 + 1
    for k in np.unique(blocks):
        rows = np.nonzero(blocks == k)[0]
        m = len(rows)
        width = 64 * int(k)
        buf = np.zeros((m, width), dtype=np.uint8)
        lens = lengths[rows]
        total = int(lens.sum())
        if total:
            row_of_byte = np.repeat(np.arange(m), lens)
            first_byte = np.cumsum(lens) - lens
            pos = np.arange(total) - np.repeat(first_byte, lens)
            buf[row_of_byte, pos] = data[np.repeat(starts[rows], lens) + pos]
        buf[np.arange(m), lens] = 0x80
        buf[:, width - 8 :] = (lens.astype("<u8") * 8).view(np.uint8).reshape(m, 8)
        words = buf.view("<u4").reshape(m, 16 * int(k)).astype(np.uint32)
        state = [np.full(m, v, dtype=np.uint32) for v in _INIT]
        for j in range(int(k)):
            _compress(state, words[:, 16 * j : 16 * (j + 1)])
        out[rows] = np.stack(state, axis=1)
    return out.astype("<u4").view(np.uint8).reshape(n, 16)


def md4_hex_array(values: pa.Array) -> pa.Array:
    """Lower-case hex MD4 of every UTF-8 string of an Arrow array; NULL stays NULL."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    n = len(values)
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + n + 1]
    data_buf = values.buffers()[2]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    digests = md4_digests(data, offsets[:-1], np.diff(offsets))
    text = np.empty((n, 32), dtype=np.uint8)
    text[:, 0::2] = _HEX[digests >> 4]
    text[:, 1::2] = _HEX[digests & 0x0F]
    hexed = pa.StringArray.from_buffers(
        n,
        pa.py_buffer(np.arange(0, 32 * (n + 1), 32, dtype=np.int32).tobytes()),
        pa.py_buffer(text.tobytes()),
    )
    return pc.if_else(values.is_valid(), hexed, pa.scalar(None, pa.string()))


def md4_hex(value: str | bytes | None) -> str | None:
    """MD4 of one value; for tests and ad-hoc use only, the jobs use :func:`md4_hex_col`."""
    if value is None:
        return None
    return md4_hex_array(pa.array([value if isinstance(value, str) else value.decode("utf-8")]))[0].as_py()


@F.arrow_udf(StringType())
def _md4_udf(values: pa.Array) -> pa.Array:
    return md4_hex_array(values)


def md4_hex_col(col: Column | str) -> Column:
    """Column expression: hex MD4 of a string column, computed batch-wise in the Python workers."""
    return _md4_udf(F.col(col) if isinstance(col, str) else col)


# The same digest as one DuckDB SQL expression over the text ``{arg}`` (lambda
# functions over lists): pad to 64-byte blocks, read little-endian words, run
# the 48 steps per block with list_reduce, and print the state as hex.
MD4_HEX_SQL = """(CASE WHEN ({arg}) IS NOT NULL THEN list_transform([list_transform([
  list_transform([encode({arg})], lambda md4_b: list_concat(
    list_transform(range(octet_length(md4_b)), lambda md4_i: ('0x' || substr(hex(md4_b), 2 * md4_i + 1, 2))::BIGINT),
    [128::BIGINT],
    list_transform(range(((55 - octet_length(md4_b)) % 64 + 64) % 64), lambda md4_i: 0::BIGINT),
    list_transform(range(8), lambda md4_i: ((octet_length(md4_b)::BIGINT * 8) >> (8 * md4_i)) & 255)))[1]],
  lambda md4_p: list_transform(range(len(md4_p) // 4), lambda md4_i:
    md4_p[4 * md4_i + 1] | (md4_p[4 * md4_i + 2] << 8) | (md4_p[4 * md4_i + 3] << 16) | (md4_p[4 * md4_i + 4] << 24)))[1]],
  lambda md4_w: list_transform([list_reduce(range(49 * (len(md4_w) // 16)), lambda md4_t, md4_i:
    CASE WHEN md4_i % 49 = 48 THEN
      {'a': (md4_t.a + md4_t.a0) & 4294967295, 'b': (md4_t.b + md4_t.b0) & 4294967295,
       'c': (md4_t.c + md4_t.c0) & 4294967295, 'd': (md4_t.d + md4_t.d0) & 4294967295,
       'a0': (md4_t.a + md4_t.a0) & 4294967295, 'b0': (md4_t.b + md4_t.b0) & 4294967295,
       'c0': (md4_t.c + md4_t.c0) & 4294967295, 'd0': (md4_t.d + md4_t.d0) & 4294967295}
    ELSE list_transform([(md4_t.a
        + CASE WHEN md4_i % 49 < 16 THEN (md4_t.b & md4_t.c) | (xor(md4_t.b, 4294967295) & md4_t.d)
               WHEN md4_i % 49 < 32 THEN (md4_t.b & md4_t.c) | (md4_t.b & md4_t.d) | (md4_t.c & md4_t.d)
               ELSE xor(xor(md4_t.b, md4_t.c), md4_t.d) END
        + md4_w[16 * (md4_i // 49) + [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15,
                                      0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15,
                                      0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15][md4_i % 49 + 1] + 1]
        + CASE WHEN md4_i % 49 < 16 THEN 0 WHEN md4_i % 49 < 32 THEN 1518500249 ELSE 1859775393 END) & 4294967295],
      lambda md4_v: list_transform([[3, 7, 11, 19, 3, 5, 9, 13, 3, 9, 11, 15][(md4_i % 49) // 16 * 4 + (md4_i % 49) % 4 + 1]],
        lambda md4_r: {'a': md4_t.d, 'b': ((md4_v << md4_r) | (md4_v >> (32 - md4_r))) & 4294967295, 'c': md4_t.b, 'd': md4_t.c,
                       'a0': md4_t.a0, 'b0': md4_t.b0, 'c0': md4_t.c0, 'd0': md4_t.d0})[1])[1]
    END,
    {'a': 1732584193::BIGINT, 'b': 4023233417::BIGINT, 'c': 2562383102::BIGINT, 'd': 271733878::BIGINT,
     'a0': 1732584193::BIGINT, 'b0': 4023233417::BIGINT, 'c0': 2562383102::BIGINT, 'd0': 271733878::BIGINT})],
    lambda md4_h: printf('%08x%08x%08x%08x',
      ((md4_h.a & 255) << 24) | (((md4_h.a >> 8) & 255) << 16) | (((md4_h.a >> 16) & 255) << 8) | (md4_h.a >> 24),
      ((md4_h.b & 255) << 24) | (((md4_h.b >> 8) & 255) << 16) | (((md4_h.b >> 16) & 255) << 8) | (md4_h.b >> 24),
      ((md4_h.c & 255) << 24) | (((md4_h.c >> 8) & 255) << 16) | (((md4_h.c >> 16) & 255) << 8) | (md4_h.c >> 24),
      ((md4_h.d & 255) << 24) | (((md4_h.d >> 8) & 255) << 16) | (((md4_h.d >> 16) & 255) << 8) | (md4_h.d >> 24)))[1])[1]
END)"""


def md4_hex_sql(arg: str) -> str:
    """The DuckDB expression computing the hex MD4 of the SQL text expression ``arg``."""
    return MD4_HEX_SQL.replace("{arg}", arg)


def md4_hex_duckdb_macro() -> str:
    """A DuckDB statement defining the macro ``md4_hex(s)``, the same digest in plain SQL."""
    return f"CREATE OR REPLACE TEMP MACRO md4_hex(s) AS {md4_hex_sql('s')};\n"


def inline_md4(sql: str) -> str:
    """Replace every call ``md4_hex(x)`` in ``sql`` by the self-contained expression, so no macro is needed.

    Text inside single-quoted literals is left alone.
    """
    token = "md4_hex("
    out, i, quoted = [], 0, False
    while i < len(sql):
        ch = sql[i]
        if ch == "'":
            quoted = not quoted
        elif (not quoted and sql.startswith(token, i)
              and (i == 0 or not (sql[i - 1].isalnum() or sql[i - 1] == "_"))):
            depth, j, inner_quoted = 1, i + len(token), False
            while depth:
                c = sql[j]
                if c == "'":
                    inner_quoted = not inner_quoted
                elif not inner_quoted and c == "(":
                    depth += 1
                elif not inner_quoted and c == ")":
                    depth -= 1
                j += 1
            out.append(md4_hex_sql(inline_md4(sql[i + len(token):j - 1])))
            i = j
            continue
        out.append(ch)
        i += 1
    return "".join(out)

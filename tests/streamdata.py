"""Cut a table into several Parquet files that arrive one after another."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(src_dir: str, name: str, order_col: str, parts: int, dest: str) -> list[str]:
    """Write ``name`` sorted by ``order_col`` as ``parts`` files; equal order values stay together."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.sort_by(order_col)
    values = table.column(order_col).to_pylist()
    n = len(values)
    bounds = [0]
    for i in range(1, parts):
        cut = i * n // parts
        while 0 < cut < n and values[cut] == values[cut - 1]:
            cut += 1
        bounds.append(max(cut, bounds[-1]))
    bounds.append(n)
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    assert pc.sum(pc.cast(pc.is_valid(table.column(order_col)), "int64")).as_py() == n
    return paths

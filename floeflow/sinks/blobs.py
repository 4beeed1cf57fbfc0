"""One file per row for binary payloads (pictures carried in float messages).

Each task writes its own rows' files through Arrow's file-system layer (local,
HDFS or object stores by URI), so no payload passes through the driver.  A
re-run task rewrites the same names, so retries are harmless.  A manifest of
the written files is saved as a Parquet table beside them.
"""

from __future__ import annotations

import sys

import pyarrow as pa

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The writer runs in the executors' Python workers; its code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fs_root(root: str) -> str:
    if root.startswith("file:") and not root.startswith("file://"):
        return "file://" + root[len("file:"):]
    return root


def write_blobs(df: DataFrame, root: str, name_col: str, bytes_col: str) -> str:
    """Write ``bytes_col`` of every row to ``<root>/<name_col>``; returns the manifest path."""
    target = _fs_root(root)

    def write(batches):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(target)
        for batch in batches:
            cols = batch.to_pydict()
            paths, sizes = [], []
            for name, data in zip(cols[name_col], cols[bytes_col]):
                path = f"{base.rstrip('/')}/{name}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(path) as out:
                    out.write(data)
                paths.append(path)
                sizes.append(len(data))
            yield pa.RecordBatch.from_pydict(
                {"path": pa.array(paths, pa.string()), "n_bytes": pa.array(sizes, pa.int32())}
            )

    manifest = df.select(name_col, bytes_col).mapInArrow(write, "path string, n_bytes int")
    out = root.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(out)
    return out

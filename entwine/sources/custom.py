"""User sources that list their slices and yield rows for each, on the Python Data Source API.

A source lists its slices in ``partitions()`` (every slice becomes one input partition, read by one
task) and yields the rows of one slice in ``read()``, in Arrow batches. ``ParquetPagesSource``
reads a Parquet table, one file or a folder of files, page by page, one row group per slice, the way a
paginated service hands out pages; a service client follows the same two methods.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class SlicePartition(InputPartition):
    def __init__(self, file: str, page: int):
        super().__init__((file, page))
        self.file = file
        self.page = page


class ParquetPagesReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns

    def partitions(self):
        import pyarrow.dataset as ds
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(self.path)
        files = ds.dataset(path, filesystem=store, format="parquet").get_fragments()
        return [SlicePartition(file.path, page) for file in files for page in range(file.num_row_groups)]

    def read(self, partition: SlicePartition) -> Iterator:
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.page], columns=self.columns):
                yield batch.select(self.columns)


class ParquetPagesSource(DataSource):
    """Options: ``path`` (a Parquet file or a folder of them, as a path or URI), ``schema`` (DDL of the columns to read)."""

    @classmethod
    def name(cls) -> str:
        return "parquet_pages"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema):
        return ParquetPagesReader(self.options["path"], [f.name for f in schema.fields])

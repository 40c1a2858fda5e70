import pyarrow as pa
import pyarrow.parquet as pq
import pytest

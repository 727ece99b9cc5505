import pyarrow.parquet as pq

from tablefit.llm.cli import main
from tablefit.llm.warc import Archive
from tests.llm.samples import write_sample_tables


def test_pack_command_writes_sequences(spark, tmp_path):
    base_dir = write_sample_tables(tmp_path, [(1, "some words"), (2, None)])
    main(["pack", f"{base_dir}/documents.parquet", f"{base_dir}/sequences"])
    (sequence,) = pq.read_table(f"{base_dir}/sequences").to_pylist()
    assert sorted(sequence["doc_ids"]) == [1, 2] and len(sequence["ids"]) == 4 * 4


def test_warc_export_import_round_trip(spark, tmp_path):
    base_dir = write_sample_tables(
        tmp_path, page_rows=[(i, "http://a.example/", "x" * 100) for i in range(3)]
    )
    main(["archive", f"{base_dir}/pages.parquet", f"{base_dir}/first"])
    main(["export-warc", f"{base_dir}/first", f"{base_dir}/files"])
    main(["import-warc", f"{base_dir}/files", f"{base_dir}/second"])
    original_df, imported_df = (
        Archive(spark, f"{base_dir}/{name}").page_index()
        for name in ("first", "second")
    )
    assert sorted(imported_df.collect()) == sorted(original_df.collect())

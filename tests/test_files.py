import gzip
import zipfile

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import spark_partition_id

from kinsift.plans.loader import read_raw_calls, count_rows_per_family, load_files
from kinsift.schema import VARIANT_FIELDS
from kinsift.sources import files
from kinsift.sources.files import INDEX_COLUMNS, InvalidIndexError, open_delivery
from kinsift.sources.shipping import ship_library
from kinsift.sources.text_files import Block, CorruptFileError
from tests.compare import sorted_rows
from tests.made_up import variant_file

HEADER = (*list(VARIANT_FIELDS)[:33], "GT_kid", "GQ_kid", *list(VARIANT_FIELDS)[33:])


def write(path, lines, line_end="\n"):
    content = "".join(line + line_end for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def index_lines(*entries):
    columns = ("remark", *reversed(INDEX_COLUMNS))
    lines = [
        "\t".join(entry.get(column, "NA") for column in columns) for entry in entries
    ]
    return ["# made up", "\t".join(columns), "# still a comment", *lines, ""]


@pytest.mark.parametrize("index_name", ["index.tsv", "index [2].tsv.gz"])
def test_loads_gzip_and_plain_files_using_per_file_headers(
    spark, tmp_path, out_dir, index_name
):
    quoted_row = {
        "rec_id": "v1",
        "aa_change": '"p.é',
        "chr": "chr1",
        "GT_kid": 1,
        "GQ_kid": 30,
    }
    write(
        tmp_path / "in 1/a+b 5%[é].tsv.gz",
        ["#", *variant_file([quoted_row], HEADER), "cut\tshort"],
    )
    trailing_flag_lines = variant_file([{"rec_id": "v1", "ucne": 1}])
    absolute_path = write(
        tmp_path / "elsewhere/b.tsv", trailing_flag_lines, line_end="\r\n"
    )
    write(tmp_path / "a.ped", ["A\tkid\t0\t0\t1\t2"])
    (tmp_path / "in 1/unlisted.gz").write_bytes(b"not gzip, and never opened")
    entries = [
        {
            "pedigree": "A",
            "variant_file": "in 1/a+b 5%[é].tsv.gz",
            "pedigree_file": "./x/../a.ped",
        },
        {
            "pedigree": "B",
            "variant_file": absolute_path,
            "gene_file": "no folder/genes.tsv",
        },
        {"pedigree": "C", "variant_file": f"file://{absolute_path}", "gado_file": ""},
    ]

    index_path = write(tmp_path / index_name, index_lines(*entries))
    store = load_files(spark, index_path, out_dir, genotypes=True)

    counts = sorted_rows(count_rows_per_family(store))
    assert counts == [("A", 1, 0, 0, 1), ("B", 1, 0, 0, 0), ("C", 1, 0, 0, 0)]
    records_df = store.table("vars").select("var_dbid", "aa_change", "ucne")
    assert sorted_rows(records_df) == [
        ("A_v1", '"p.é', None),
        ("B_v1", None, 1),
        ("C_v1", None, 1),
    ]
    assert sorted_rows(store.table("genos")) == [("chr1_NA_NA_NA", "kid", "A", 1, 30)]
    quarantined_df = store.table("bad_lines").select(
        "file_path", "line_no", "line_text", "reason"
    )
    assert sorted_rows(quarantined_df) == [
        ("in 1/a+b 5%[é].tsv.gz", 4, "cut\tshort", "too_few_cells")
    ]
    assert store.table("file_report").filter("is_absent").count() == 11


def test_loads_files_regardless_of_name_and_preserves_genotype_text(
    spark, tmp_path, out_dir
):
    gt_by_file = {
        "_a.tsv": "0/1",
        ".b.tsv.gz": "1|1",
        "c.tsv.bgz": "2",
        "_in/plain.gz": "./.",
    }
    for i, (name, gt_text) in enumerate(gt_by_file.items()):
        header, line = variant_file(
            [{"rec_id": "v", "chr": i, "GT_kid": gt_text}], HEADER
        )
        chunks = [f"{header}\n".encode(), line.encode()]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        output_chunks = map(gzip.compress, chunks) if ".tsv." in name else chunks
        (tmp_path / name).write_bytes(b"".join(output_chunks))
    write(tmp_path / "empty", [])
    entries = [
        {"pedigree": name, "variant_file": name, "gene_file": "empty"}
        for name in gt_by_file
    ]

    index_path = write(tmp_path / "_index", index_lines(*entries))
    store = load_files(spark, index_path, out_dir, genotype_text=True)

    calls_df = read_raw_calls(store).select("pid", "gt_text", "gq_text", "copies")
    assert set(sorted_rows(calls_df)) == set(
        zip(gt_by_file, gt_by_file.values(), ["NA"] * 4, [1, 2, 2, None])
    )
    assert store.table("vars").count() == 4
    missing_df = store.table("file_report").filter("is_absent").select("file_path")
    assert sorted_rows(missing_df) == [("NA",)] * 12


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_each_line_is_read_exactly_once_for_any_block_size(tmp_path, ending):
    lines = ["", "é", "", "", "a longer line", "x" * 70_000, "last"]
    content = ("\r\n".join(lines[:3]) + "\n" + "\n".join(lines[3:]) + ending).encode()
    (tmp_path / "file").write_bytes(content)
    for offsets in [[offset] for offset in range(1, 30)] + [
        [*range(1, 40), 66_000, len(content) - 1]
    ]:
        spans = zip([0, *offsets], [*offsets, None])
        batches = (
            b
            for span in spans
            for b in Block(f"file:{tmp_path}/file", False, *span).lines()
        )
        assert [line for batch in batches for line in batch.to_pylist()] == lines


def test_line_numbers_are_preserved_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_BYTES", 1000)
    names = ("a.txt", "b.txt.gz", "c.txt")
    for name in names:
        write(tmp_path / "data" / name, [f"{name} {n}" for n in range(1, 801)])
    entries = [{"pedigree": name, "gado_file": name} for name in names]
    index_path = write(tmp_path / "index", index_lines(*entries))

    with open_delivery(spark, index_path, base_dir=str(tmp_path / "data")) as delivery:
        actual = set(sorted_rows(delivery.lines))
        pedigrees = [
            row.pedigree for row in delivery.manifest.orderBy("entry_no").collect()
        ]

    assert actual == {(name, n, f"{name} {n}") for name in names for n in range(1, 801)}
    assert pedigrees == list(names)


def test_gzip_file_is_read_once_and_parsed_in_parallel(spark, tmp_path, configure):
    configure("parquet.block.size", 50_000)
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    write(
        tmp_path / "ranks.gz", ["title", *(f"x\tgene {n}\t{n}" for n in range(40_000))]
    )
    index_path = write(
        tmp_path / "index", index_lines({"pedigree": "A", "gado_file": "ranks.gz"})
    )
    with open_delivery(spark, index_path) as delivery:
        write(tmp_path / "ranks.gz", ["never read"])
        partition_counts = (
            delivery.parse().lines.groupBy(spark_partition_id()).count().collect()
        )
    assert len(partition_counts) >= 4 and sum(n for _, n in partition_counts) == 40_000


def test_finds_header_after_first_block(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_BYTES", 100)
    write(tmp_path / "ranks", [*["# a comment"] * 30, "title", *["x\tgene\t1"] * 30])
    index_path = write(
        tmp_path / "index", index_lines({"pedigree": "A", "gado_file": "ranks"})
    )
    with open_delivery(spark, index_path) as delivery:
        assert delivery.openings.select("first.*").collect() == [(31, "title")]


def test_corrupt_files_are_reported_and_can_be_fully_quarantined(
    spark, tmp_path, out_dir
):
    names = ("whole.gz", "cut.gz", "garbled.gz")
    for name in names:
        write(
            tmp_path / name, (f"{name}\tperson {n}\t0\t0\t1\t2" for n in range(20_000))
        )
    # Corrupt the files near the end, so that many lines are still readable.
    content = (tmp_path / "cut.gz").read_bytes()
    (tmp_path / "cut.gz").write_bytes(content[:-2000])
    (tmp_path / "garbled.gz").write_bytes(
        content[:-2000] + bytes(1000) + content[-1000:]
    )
    entries = [{"pedigree": name, "pedigree_file": name} for name in names]
    index_path = write(tmp_path / "index", index_lines(*entries))

    with pytest.raises(CorruptFileError, match="2 damaged: .*/cut.gz: .*/garbled.gz: "):
        load_files(spark, index_path, out_dir)
    store = load_files(spark, index_path, out_dir, skip_damaged=True)

    assert sorted_rows(store.table("samples").groupBy("pid").count()) == [
        ("whole.gz", 20_000)
    ]
    quarantined_df = store.table("bad_lines").select("file_path", "line_no", "reason")
    assert sorted_rows(quarantined_df) == [
        (name, None, "damaged_file") for name in names[1:]
    ]
    report_df = store.table("file_report").filter("file_path = 'cut.gz'")
    assert sorted_rows(report_df.select("is_absent", "n_good", "n_bad")) == [
        (False, 0, 0)
    ]


def test_empty_index_creates_empty_store(spark, tmp_path, out_dir):
    store = load_files(
        spark, write(tmp_path / "index.tsv", index_lines()), out_dir, "split"
    )
    assert store.table("vars_scores").count() == 0


@pytest.mark.parametrize(
    "lines, complaint",
    [
        (["\t".join(INDEX_COLUMNS[:-1])], "lacks the columns n_affected_samples"),
        (["# nothing else"], "lacks the columns pedigree"),
        (["\t".join(INDEX_COLUMNS), "A\tgenes.tsv"], "line 2 .* too few cells"),
    ],
)
def test_rejects_invalid_index(spark, tmp_path, out_dir, lines, complaint):
    with pytest.raises(InvalidIndexError, match=complaint):
        load_files(spark, write(tmp_path / "index.tsv", lines), out_dir)


def test_library_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_library(spark)
    [archive_uri] = spark.sparkContext.listFiles
    with zipfile.ZipFile(SparkFiles.get(archive_uri.rpartition("/")[2])) as archive:
        assert "kinsift/sources/text_files.py" in archive.namelist()

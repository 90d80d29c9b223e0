"""Test data builders. All families, people and variants here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kinsift.schema import INPUT_TABLES, SCORES, VARIANT_FIELDS
from kinsift.sources.delivery import FILE_KINDS

START_TIME = datetime(2024, 3, 1, 22, tzinfo=UTC)


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table].schema)), path
    )


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for table in INPUT_TABLES:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def make_record(pid: str, rec_id: str, **values) -> dict:
    """Build a rare missense variant record; ``values`` override the defaults."""
    return {
        "var_dbid": f"{pid}_{rec_id}",
        "var_uniqueid": "chr4_100_A_G",
        "pid": pid,
        "tot_aff": 1,
        "rec_id": rec_id,
        "var_id": "site",
        "gene": "VHL",
        "chr": "chr4",
        "start_pos": 100,
        "end_pos": 100,
        "ref_allele": "A",
        "alt_allele": "G",
        "var_type": "SNV",
        "max_pop_af": 0.0001,
        "cohort_af": 0.001,
        "db_source": "NA",
        "reg_type": "NA",
        "consequence": "missense_variant",
    } | values


def make_pair(pid: str, rec_id: str, v1: str, v2: str, **values) -> dict:
    ids = {"var_dbid": f"{pid}_{rec_id}", "v1": f"{pid}_{v1}", "v2": f"{pid}_{v2}"}
    return ids | {"pid": pid, "tot_aff": 1, "gene": "VHL", "num_aff": 1} | values


def make_sample(
    pid: str, sample_id: str, father: str = "0", mother: str = "0", **values
) -> dict:
    return {
        "pid": pid,
        "sample_id": sample_id,
        "father_id": father,
        "mother_id": mother,
    } | values


def make_call(
    pid: str, sampleid: str, allele: str, gt: int | None, gq: int | None = 99
) -> dict:
    return {
        "var_uniqueid": allele,
        "sampleid": sampleid,
        "pid": pid,
        "gt": gt,
        "gq": gq,
    }


def entry(entry_no: int, pedigree: str, **values) -> dict:
    """Build an index entry with file paths ``<entry_no>/<kind>``; ``values`` override the defaults."""
    files = {kind.name: f"{entry_no}/{kind.name}" for kind in FILE_KINDS}
    counts = {"n_all_samples": "3", "n_affected_samples": "1"}
    return {"entry_no": entry_no, "pedigree": pedigree} | files | counts | values


def file_lines(path: str, lines: Iterable[str]) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": 10 * i,
            "line_text": line,
            "written_at": START_TIME + timedelta(hours=i),
        }
        for i, line in enumerate(lines, start=1)
    ]


def variant_file(
    rows: Iterable[dict], header: Sequence[str] = tuple(VARIANT_FIELDS)
) -> list[str]:
    """Return a TSV header followed by one line per row, with NA for missing cells."""
    return [
        "\t".join(header),
        *["\t".join(str(row.get(col, "NA")) for col in header) for row in rows],
    ]


# IDs that collide when concatenated ("A" + "1_r1", "A_1" + "r1"), or differ only in case or Unicode form.
PIDS = ("A", "A_1", "a", "vHl \u00c9", "vHl E\u0301", "x/y'z", "#7")
GENES = ("VHL", "VHL", "VHL", "DSP", "DSP", "vhl", " DSP", "MıB1", "MIB1")
CONSEQUENCES = (
    *(
        "missense_variant",
        "stop_gained",
        "splice_donor_variant",
        "intron_variant",
        "exonic_sv",
    ),
    *(
        "exonic_sv",
        "enhancer_variant",
        "silencer_variant",
        "NA",
        "stop_gained&intron_variant",
    ),
)
MALFORMED_NUMBERS = (
    *(
        "NA",
        "",
        " ",
        ".",
        "nan",
        "Infinity",
        "1d",
        "0x10",
        "0/1",
        "0.12,0.4",
        "1_000",
        "٣",
    ),
    *(
        " 2 ",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1e-3",
        "1E+2",
        "1e",
        "- 1",
        "9223372036854775808",
    ),
)


def make_edge_case_cohort(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables so that ties, nulls and boundary values are frequent."""
    rng = random.Random(seed)
    return _make_edge_case_store(rng) | _make_corrupt_delivery(rng)


def _make_edge_case_store(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    alleles = [
        (
            choice(["chr1", "chr4", "chr4", "chr4", "chrX"]),
            500_000 * i + choice([0, 1]),
            *bases,
        )
        for i in range(24)
        for bases in [choice(["AG", "CT", "AC", "GG", ("TA", "G")])]
    ]
    samples = [
        make_sample(
            pid,
            f"{name}{i}",
            *[parent + str(i) * (parent != "0") for parent in parents],
        )
        | {"sex": choice([1, 2, 0, None]), "affected": choice([1, 2, 2, 2, -9, None])}
        for i, pid in enumerate(PIDS)
        for name, parents in (
            ("f", "00"),
            ("m", choice(["00", "00", "0x", "c0"])),
            ("c", "fm"),
            ("d", choice(["fm", "ff", "dm", "cm"])),
        )
    ]
    records = [
        _make_edge_case_record(rng, choice(PIDS), f"r{i}", choice(alleles))
        for i in range(1500)
    ]
    ids = [row["var_dbid"] for row in records] + ["gone"] * 30
    pairs = [
        make_pair(
            choice(PIDS),
            f"p{i}",
            "",
            "",
            gene=choice(GENES),
            num_aff=choice([1, 1, 1, 2, None]),
        )
        | {
            "v1": (first_id := choice(ids)),
            "v2": first_id if rng.random() < 0.1 else choice(ids),
        }
        for i in range(2000)
    ]
    calls = [
        make_call(
            sample["pid"] if rng.random() < 0.97 else choice(PIDS),
            sample["sample_id"],
            "_".join(map(str, allele)),
            choice([0, 0, 0, 1, 1, 2, 2, 2, 2, -1, 3, None]),
            choice([99, 99, 99, 99, 60, 20, 19, None]),
        )
        for sample in [*samples[4:], make_sample("A_1", "stranger")]
        for allele in alleles
        if rng.random() < 0.95
    ]
    de_novo_genotypes = {"f": 0, "m": 0, "c": 1}
    calls += [
        make_call(pid, f"{name}{i}", "chr9_5_C_A", gt)
        for i, pid in enumerate(PIDS[:3])
        for name, gt in de_novo_genotypes.items()
    ]
    samples += [
        make_sample("A", "mum", affected=1),
        make_sample("A", "son", "0", "mum", sex=1, affected=2),
    ]
    for i, (gt, gq) in enumerate([(1, 20), (1, 19), (2, 99)]):
        chrx_allele = f"chrX_{i}_A_G"
        overrides = {"var_uniqueid": chrx_allele, "chr": "chrX", "hom_unaff": 0}
        records += [
            make_record("A", f"x{i}{gene}", gene=gene, **overrides)
            for gene in ("VHL", "DSP")
        ]
        calls += [
            make_call("A", "mum", chrx_allele, gt, gq),
            make_call("A", "son", chrx_allele, 2),
        ]
    trio = ("kid", "pa", "ma")
    samples.append(make_sample("a", *trio, affected=2))
    for i, genotypes in enumerate(["110", "101", "120"]):
        records.append(make_record("a", f"t{i}", var_uniqueid=f"chr7_{i}_A_G"))
        calls += [
            make_call("a", name, f"chr7_{i}_A_G", int(gt))
            for name, gt in zip(trio, genotypes)
        ]
    pairs.append(make_pair("a", "of the trio", "t1", "t0"))
    gado_scores = (None, 0.0, 0.5, 0.9, 0.9, 1.0)
    return {
        "vars": records,
        "comphet": pairs,
        "genos": [*calls, make_call("a", "f2", "chr9_1_A_T", 1)],
        "samples": samples,
        "families": [
            {"pid": pid, "n_all": n_all, "n_affected": choice([1, 1, 2, 0, None])}
            for pid, n_all in zip(
                [*PIDS[1:], "idle 1", "idle 2"], [3, 2, 4, 3, None, 5, 3, 3]
            )
        ],
        "genes_hpo": [
            {
                "pid": pid,
                "gene": gene,
                "gado_zscore": choice(gado_scores),
                "gado_perc": choice(gado_scores),
            }
            for pid in PIDS
            for gene in sorted(set(GENES))
            if rng.random() < 0.85
        ],
        "genes": [
            {"gene": "VHL", "pli_exac": 0.9, "max_transcript_length": 0, "rvis": -1.5},
            {
                "gene": "DSP",
                "pli_exac": 1.0,
                "pli_gnomad": 0.1,
                "max_transcript_length": 700,
            },
            {"gene": "vhl", "pli_gnomad": 0.95},
        ],
        "gene_panels": [
            {
                "panel": choice(["heart", "eye"]),
                "gene": choice([*GENES, "dsp ", None]),
                "inheritance": choice(["dominant", "recessive", "Dominant", None]),
            }
            for _ in range(16)
        ],
        "variant_reviews": 2
        * [
            {
                "review_id": i,
                "var_uniqueid": choice(records)["var_uniqueid"],
                "verdict": choice(
                    ["pathogenic", "benign", "benign", "uncertain", None]
                ),
                "reviewed_at": choice(
                    [START_TIME, START_TIME + timedelta(days=1), None]
                ),
            }
            for i in range(60)
        ],
    }


def _make_edge_case_record(
    rng: random.Random, pid: str, rec_id: str, allele: tuple
) -> dict:
    choice = rng.choice
    scores = (None, None, 0.1, 0.5, 0.6, 0.8, 20.0)
    return make_record(
        pid,
        rec_id if rng.random() < 0.9 else "r1",
        var_dbid=f"{pid}_{rec_id}",
        var_uniqueid="_".join(map(str, allele)),
        chr=allele[0],
        start_pos=choice([allele[1]] * 12 + [None]),
        end_pos=choice(
            [None, allele[1] - 1, *[allele[1] + n for n in (0, 79, 99, 100, 2_500_000)]]
        ),
        gene=choice(GENES),
        var_type=choice(
            ["SNV", "SNV", "INDEL", "DEL", "DEL", "DUP", "DEL:MEI", "INS", "BND"]
        ),
        consequence=choice(CONSEQUENCES),
        aa_change=choice([None, "", 'p."X"']),
        max_pop_af=choice([0.0, 0.0001, 0.0001, 0.0099, 0.0099, 0.01, None]),
        cohort_af=choice([0.001, 0.001, 0.001, 0.0499, 0.0499, 0.05, None]),
        cohort_het=choice([0, 1, 5, 5, 6, None]),
        reg_id=choice([None, "", "E1", "E2", "E3"]),
        db_source=choice(["NA", "", "b,a", "a, a,,NA"]),
        sup_comphet_mum=choice([None, "", " ", "NA"]),
        sup_comphet_dad=choice(["", "1"]),
        **{
            name: choice([1, 1, 1, 1, 0, 2, None])
            for name in ("tot_aff", "sup_rec", "sup_dnm")
        },
        **{name: choice([1, 1, 1, 0, 2, None]) for name in ("hom_aff", "het_aff")},
        **{name: choice([0, 0, 0, 0, 1, None]) for name in ("hom_unaff", "het_unaff")},
        **{name: choice(scores) for name in SCORES},
    )


def _make_corrupt_delivery(rng: random.Random) -> dict[str, list[dict]]:
    """Generate deliberately corrupt files covering every defect seen in upstream deliveries."""
    choice = rng.choice
    rec_ids = ("r1", "1_r1", "", "NA", *[f"r{i}" for i in range(2, 20)])

    def numeric_cell(*valid_values: object) -> str:
        return (
            choice(MALFORMED_NUMBERS)
            if rng.random() < 0.15
            else str(choice(valid_values))
        )

    def make_variant_lines() -> list[str]:
        header = list(VARIANT_FIELDS)[: choice([64] * 7 + [63])]
        genotype_columns = (
            "GT_f1 GQ_f1 GT_c2 GQ_c2 GT_c2 GT_only GQ_only2 GT_ GT_GT_x".split()
        )
        for name in rng.sample(genotype_columns, choice([0, 4, 6, 9])):
            header.insert(choice([0, 1, 5, 33, 33, 99]), name)
        rows = [
            {name: numeric_cell(0, 0, 1) for name in header}
            | {
                "rec_id": choice(rec_ids),
                "gene": choice(GENES),
                "chr": "chr4",
                "start_pos": choice(["1", "2", "3", "01", "NA"]),
                "ref_allele": choice(["A", "A_A"]),
                "alt_allele": choice(["G", "A_G", '"']),
                "var_type": choice(["SNV", "DEL"]),
                "consequence": choice(CONSEQUENCES),
                "sup_rec": numeric_cell(1),
            }
            for _ in range(30)
        ]
        return variant_file(rows, header)

    def make_tsv_lines(has_header: bool, *cell_factories) -> list[str]:
        rows = [
            [make_cell() for make_cell in cell_factories]
            for _ in range(choice([8, 16]))
        ]
        return ["title"] * has_header + ["\t".join(row) for row in rows]

    def one_of(*values: str):
        return lambda: choice(values)

    file_factories = {
        "variant_file": make_variant_lines,
        "gene_file": lambda: make_tsv_lines(
            True, one_of("x"), one_of(*GENES), *[lambda: numeric_cell(1, 0.5)] * 12
        ),
        "comphet_file": lambda: make_tsv_lines(
            True,
            one_of(*rec_ids),
            one_of(*GENES),
            *[one_of(*rec_ids)] * 2,
            lambda: numeric_cell(1, 2),
        ),
        "pedigree_file": lambda: make_tsv_lines(
            False,
            one_of(*PIDS),
            *[one_of("f1", "c2", "0")] * 3,
            *[lambda: numeric_cell(1, 2, -9)] * 2,
        ),
        "gado_file": lambda: make_tsv_lines(
            True, one_of("x"), one_of(*GENES), lambda: numeric_cell(*range(-3, 40))
        ),
    }

    def corrupt_lines(source_lines: list[str]) -> Iterable[str]:
        yield from ["## made up"] * choice([0, 2])
        yield source_lines[0]
        for line in source_lines[1:]:
            truncated = line[: len(line) // 3]
            corruptions = [
                [line, line],
                [line, ""],
                ["# note", line],
                [line + "\t"],
                [truncated],
            ]
            yield from choice(corruptions) if rng.random() < 0.2 else [line]

    manifest, lines = [], file_lines("stray.tsv", ["x"]) + file_lines(
        "notes.txt", ["# only this"]
    )
    for i, pid in enumerate([*PIDS, "A", "A_1", "new"]):
        paths = {
            kind: f"b {i % 2}/[{i}]+100%é.{kind}{choice(['', '.gz'])}"
            for kind in file_factories
        }
        for kind, path in paths.items():
            lines += file_lines(path, corrupt_lines(file_factories[kind]()))
        counts = {
            "n_all_samples": numeric_cell(3, 2, -1),
            "n_affected_samples": numeric_cell(1),
        }
        manifest.append(entry(100 - 7 * i if i % 2 else 7 * i, pid, **paths, **counts))
    manifest += [
        manifest[0] | {"entry_no": 200},
        manifest[1]
        | {
            "entry_no": 201,
            "pedigree": "twin",
            "gene_file": manifest[1]["variant_file"],
        },
        manifest[2]
        | {"entry_no": 202, "variant_file": "notes.txt", "pedigree_file": "notes.txt"},
        entry(
            -1, "nothing came", variant_file=None, gene_file="NA", n_all_samples=None
        ),
    ]
    rng.shuffle(lines)
    return {"manifest": manifest, "file_lines": lines}

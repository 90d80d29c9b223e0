"""Test model accuracy on held-out data and check decompositions against dense linear algebra."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from kinsift.models import ancestry, phenotypes, scoring
from kinsift.sources.store import Store
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.made_up import make_call, make_record

HELD_OUT = "var_uniqueid[:5] IN ('chr1_', 'chr2_', 'chr3_') AS held_out"


def test_pathogenicity_model_meets_auc_threshold_on_held_out_chromosomes(
    spark, data_root, out_dir
):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = (
        scoring.pathogenicity_model(spark, data_dir, out_dir).toArrow().to_pandas()
    )
    test_pdf = scored_pdf[scored_pdf.held_out]
    pathogenic, benign = (
        test_pdf.probability[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(pathogenic[:, None] - benign).mean() + 1) / 2
    assert auc >= 0.85 and scored_pdf.probability.between(0, 1).all()

    store = Store(spark, out_dir)
    [metrics] = sorted_rows(store.table("pathogenicity_quality"))
    assert metrics == pytest.approx((len(pathogenic) + len(benign), auc), abs=1e-3)
    saved_model = PipelineModel.load(store.export_path("pathogenicity_model"))
    first_row = (
        saved_model.transform(Store(spark, data_dir).table("vars"))
        .orderBy("var_dbid")
        .first()
    )
    [expected_probability] = scored_pdf.probability[
        scored_pdf.var_uniqueid == first_row.var_uniqueid
    ]
    assert first_row.probability[1] == pytest.approx(expected_probability)


def test_labels_use_latest_verdict_and_held_out_labels_do_not_leak(
    spark, awkward_dir, tables
):
    labels_sql = f"""
        SELECT DISTINCT var_uniqueid, list_position(['benign', 'pathogenic'], verdict) - 1 AS label,
            {HELD_OUT}
        FROM vars LEFT JOIN (
            SELECT DISTINCT ON (var_uniqueid) * FROM variant_reviews
            ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
        ) USING (var_uniqueid)"""
    scored_df = scoring.pathogenicity_model(spark, awkward_dir)
    assert_same_rows(scored_df.drop("probability"), run_sql(awkward_dir, labels_sql))

    records = pq.read_table(f"{awkward_dir}/vars.parquet").to_pylist()
    reviews = pq.read_table(f"{awkward_dir}/variant_reviews.parquet").to_pylist()
    non_chr1_reviews = [
        review for review in reviews if not review["var_uniqueid"].startswith("chr1_")
    ]
    assert len(non_chr1_reviews) < len(reviews)
    rescored_df = scoring.pathogenicity_model(
        spark, tables(vars=records, variant_reviews=non_chr1_reviews)
    )
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


def test_cadd_model_beats_baseline_rmse_on_held_out_chromosomes(
    spark, cohort_dir, out_dir
):
    imputed_df = scoring.impute_missing_cadd(spark, cohort_dir, out_dir)
    expected_sql = f"""
        SELECT DISTINCT ON (var_uniqueid) var_uniqueid, cadd_phredscore AS observed, {HELD_OUT}
        FROM vars WHERE var_type IN ('SNV', 'INDEL') ORDER BY var_dbid"""
    assert_same_rows(
        imputed_df.drop("predicted", "filled_score"), run_sql(cohort_dir, expected_sql)
    )

    alleles = imputed_df.toArrow().to_pandas()
    assert alleles.filled_score.equals(alleles.observed.fillna(alleles.predicted))
    test_pdf = alleles[alleles.held_out].dropna()
    train_mean = alleles.observed[~alleles.held_out].mean()
    rmse, baseline_rmse = (
        np.sqrt(((y_pred - test_pdf.observed) ** 2).mean())
        for y_pred in (test_pdf.predicted, train_mean)
    )
    assert rmse <= 0.55 * baseline_rmse
    [metrics] = sorted_rows(Store(spark, out_dir).table("cadd_quality"))
    assert metrics == pytest.approx((len(test_pdf), rmse, baseline_rmse))


@pytest.mark.parametrize("observed", [[None], [7.0], [7.0, 9.0]])
def test_models_handle_minimal_training_data(spark, tables, observed):
    records = [
        make_record(
            "A",
            f"v{n}",
            var_uniqueid=f"chr4_{n}",
            cadd_phredscore=score,
            linsight=score,
        )
        for n, score in enumerate([*observed, float("nan"), float("inf")])
    ]
    review = {"review_id": 1, "var_uniqueid": "chr4_0", "verdict": "benign"}
    data_dir = tables(vars=records, variant_reviews=[review])
    assert np.isfinite(
        sorted_rows(scoring.impute_missing_cadd(spark, data_dir).select("predicted"))
    ).all()
    assert set(
        sorted_rows(scoring.pathogenicity_model(spark, data_dir).select("probability"))
    ) == {(0.5,)}


def assert_principal_components(spark, data_dir):
    calls = run_sql(
        data_dir, "SELECT *, if(gt IN (1, 2), gt, 0) AS dosage FROM genos"
    ).to_pandas()
    dosages = calls.pivot(
        index="sampleid", columns="var_uniqueid", values="dosage"
    ).fillna(0)
    p = dosages.mean() / 2
    matrix = ((dosages - 2 * p) / np.sqrt(2 * p * (1 - p))).loc[
        :, p.between(0.05, 0.95)
    ]
    eigenvalues = np.append(np.linalg.svd(matrix, compute_uv=False) ** 2, [0, 0])[:2]

    result = ancestry.genotype_principal_components(spark, data_dir)
    result = result.toArrow().to_pandas().set_index("sampleid", verify_integrity=True)
    assert set(result.index) == set(matrix.index) and set(result.n_markers) == {
        matrix.shape[1]
    }
    scores = result.loc[matrix.index, ["pc1", "pc2"]].to_numpy()
    assert scores.T @ scores == pytest.approx(np.diag(eigenvalues), rel=1e-3, abs=1e-6)
    assert scores.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    loadings = np.linalg.lstsq(matrix, scores)[0]
    assert loadings.T @ loadings == pytest.approx(
        np.diag(eigenvalues > 1e-9).astype(float), abs=1e-6
    )


def test_pca_matches_dense_svd_on_typical_cohort(spark, cohort_dir):
    assert_principal_components(spark, cohort_dir)


@pytest.mark.parametrize(
    "genotypes", [["1"], ["0", "0"], ["1", "1"], ["0", "1", "2"], ["00", "22", "11"]]
)
def test_pca_components_beyond_matrix_rank_are_zero(spark, tables, genotypes):
    calls = [
        make_call("A", f"s{sample}", f"allele{marker}", int(gt))
        for sample, row in enumerate(genotypes)
        for marker, gt in enumerate(row)
    ]
    assert_principal_components(spark, tables(genos=calls))


@pytest.mark.parametrize(
    "n_markers, broadcast_keys", [(4, {"var_uniqueid"}), (8, set())]
)
def test_pca_broadcasts_markers_only_within_row_limit(
    spark, tables, broadcasts, monkeypatch, n_markers, broadcast_keys
):
    monkeypatch.setattr(ancestry, "_MAX_BROADCAST_ROWS", 5)
    genotypes = np.random.default_rng(0).integers(3, size=(20, n_markers))
    calls = [
        make_call("A", f"s{s}", f"allele{m}", int(gt))
        for (s, m), gt in np.ndenumerate(genotypes)
    ]
    assert_principal_components(spark, tables(genos=calls))
    assert set().union(*broadcasts) & {"sampleid", "var_uniqueid"} == broadcast_keys


def test_pca_raises_when_not_converged(spark, cohort_dir, monkeypatch):
    monkeypatch.setattr(ancestry, "_MAX_STEPS", 1)
    with pytest.raises(ancestry.ConvergenceError):
        ancestry.genotype_principal_components(spark, cohort_dir)


def assert_valid_clusters(spark, data_dir, out_dir):
    """Validate the clusters and return the within-cluster and total sums of squares."""
    scores = run_sql(
        data_dir, "FROM genes_hpo WHERE gado_zscore IS NOT NULL"
    ).to_pandas()
    matrix = scores.pivot(index="pid", columns="gene", values="gado_zscore")
    vectors = matrix.div(np.sqrt((matrix**2).sum(axis=1)), axis=0).fillna(0)

    result = (
        phenotypes.phenotype_family_clusters(spark, data_dir, out_dir)
        .toArrow()
        .to_pandas()
    )
    assert sorted(result.pid) == sorted(vectors.index)
    result = result.set_index("pid").loc[vectors.index]
    assert set(result.cluster_id) == set(range(min(8, len(vectors.drop_duplicates()))))
    assert list(result.n_genes) == list(matrix.count(axis=1))
    centroids = vectors.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result.cluster_id]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances - distances.min(axis=1) <= 1e-6).mean() >= 0.99
    for cluster_id, gene, mean in sorted_rows(
        Store(spark, out_dir).table("phenotype_cluster_means")
    ):
        assert mean == pytest.approx(centroids.at[cluster_id, gene])
    return (assigned_distances**2).sum(), (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_beats_single_cluster_baseline_on_typical_cohort(
    spark, cohort_dir, out_dir
):
    inertia, baseline_inertia = assert_valid_clusters(spark, cohort_dir, out_dir)
    assert inertia <= 0.93 * baseline_inertia


@pytest.mark.parametrize("n_rare", [0, 3, 7])
def test_no_empty_clusters_with_duplicate_and_zero_vectors(
    spark, tables, out_dir, n_rare
):
    vectors = [(1.0, None)] * 200 + [(0.0, 0.0)] * 2 + [(None, None)]
    vectors += [(1.0, 10.0**-n) for n in range(-2, n_rare - 2)]
    scores = [
        {"pid": f"family{n}", "gene": gene, "gado_zscore": score}
        for n, vector in enumerate(vectors)
        for gene, score in zip("ab", vector)
    ]
    assert_valid_clusters(spark, tables(genes_hpo=scores), out_dir)


def test_clustering_handles_few_families_with_many_genes_and_extreme_scores(
    spark, tables, out_dir
):
    scores = [
        {"pid": "wide", "gene": f"g{n}", "gado_zscore": 1.0} for n in range(20_000)
    ]
    scores += [
        {"pid": pid, "gene": "g0", "gado_zscore": z}
        for pid, z in zip("ab", (1e300, 2.0))
    ]
    result_df = phenotypes.phenotype_family_clusters(
        spark, tables(genes_hpo=scores), out_dir
    )
    a, b, wide = sorted_rows(result_df)
    assert a[2] == b[2] != wide[2] and a[3] == pytest.approx(0, abs=1e-6)

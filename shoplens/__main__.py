"""Command line: run the batch jobs with paths and the task as arguments.

    python -m shoplens chain    --input IN --output OUT [--stages category_fix rich_sales monthly_sales]
    python -m shoplens csv-chain --input CSV_FOLDER --output OUT [--overwrite]
    python -m shoplens quarantine --input IN --output OUT [--overwrite]
    python -m shoplens vectors  --monthly MONTHLY --output OUT [--keep-unseen]
    python -m shoplens boosted  --vectors VECTORS --output OUT [--seed 42]
    python -m shoplens linear   --vectors VECTORS --output OUT [--seed 42]
    python -m shoplens select   --vectors VECTORS --model MODEL --output OUT
    python -m shoplens encode   --monthly MONTHLY --encoder ENCODER --output OUT [--overwrite]
    python -m shoplens score    --vectors VECTORS --model MODEL --output OUT [--kind linear] [--overwrite]

``--master`` sets the Spark master (default: the one spark-submit provides).
"""

from __future__ import annotations

import argparse
import json

from shoplens.ml import models as M
from shoplens.ml.vectors import slot_names
from shoplens.plans.audits import run_quarantine
from shoplens.plans.exports import export_flat_features, fit_flat_pipeline
from shoplens.plans.features import encode_rows, run_feature_vectors
from shoplens.plans.jobs import CHAIN_STAGES, run_chain, run_csv_chain
from shoplens.plans.models import coefficient_rows, linear_summary, run_selected_features, score_rows
from shoplens.session import build_session
from shoplens.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("--master")
    sub = parser.add_subparsers(dest="task", required=True)
    chain = sub.add_parser("chain", help="category fix, rich table and monthly table")
    chain.add_argument("--input", required=True)
    chain.add_argument("--output", required=True)
    chain.add_argument("--stages", nargs="+", default=list(CHAIN_STAGES), choices=CHAIN_STAGES)
    vec = sub.add_parser("vectors", help="fit and save the encoders, write feature vectors")
    vec.add_argument("--monthly", required=True)
    vec.add_argument("--output", required=True)
    vec.add_argument("--keep-unseen", action="store_true", help="give category values not seen here a slot of their own")
    for name in ("boosted", "linear"):
        p = sub.add_parser(name, help=f"train and save the {name} model, write holdout results")
        p.add_argument("--vectors", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--seed", type=int, default=M.DEFAULT_SEED)
    sel = sub.add_parser("select", help="write the flat and vector tables of the used slots")
    sel.add_argument("--vectors", required=True)
    sel.add_argument("--model", required=True)
    sel.add_argument("--output", required=True)
    sel.add_argument("--csv", action="store_true", help="also write the flat table as comma-separated text")
    sel.add_argument("--overwrite", dest="mode", action="store_const", const="overwrite", default="errorifexists")
    flat = sub.add_parser("export", help="all monthly features as comma-separated text, by a saved pipeline")
    flat.add_argument("--monthly", required=True)
    flat.add_argument("--pipeline", required=True, help="where the pipeline is saved")
    flat.add_argument("--fit", action="store_true", help="fit the pipeline on these rows and save it first")
    flat.add_argument("--output", required=True)
    flat.add_argument("--overwrite", dest="mode", action="store_const", const="overwrite", default="errorifexists")
    for name, inputs, text in (
            ("csv-chain", ["--input"], "the same tables from and to comma-separated text"),
            ("quarantine", ["--input"], "set faulty sales lines aside and enrich the others"),
            ("encode", ["--monthly", "--encoder"], "vectors of new monthly rows by saved encoders"),
            ("score", ["--vectors", "--model"], "predictions by a saved model")):
        p = sub.add_parser(name, help=text)
        for option in [*inputs, "--output"]:
            p.add_argument(option, required=True)
        p.add_argument("--overwrite", dest="mode", action="store_const", const="overwrite", default="errorifexists")
        if name == "score":
            p.add_argument("--kind", choices=("boosted", "linear"), default="boosted")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.task == "chain":
        result = run_chain(spark, args.input, args.output, tuple(args.stages))
    elif args.task == "vectors":
        unseen = "keep" if args.keep_unseen else "error"
        _, path = run_feature_vectors(spark, spark.read.parquet(args.monthly), args.output, unseen)
        result = {"vectors": path}
    elif args.task == "csv-chain":
        result = run_csv_chain(spark, args.input, args.output, args.mode)
    elif args.task == "quarantine":
        result = run_quarantine(spark, args.input, f"{args.output}/quarantine", f"{args.output}/rich", args.mode)
    elif args.task == "export":
        monthly = spark.read.parquet(args.monthly)
        if args.fit:
            fit_flat_pipeline(monthly, args.pipeline)
        result = {"rows": export_flat_features(spark, monthly, args.pipeline, args.output, args.mode)}
    elif args.task == "encode":
        encode_rows(spark, spark.read.parquet(args.monthly), args.encoder, args.output, args.mode)
        result = {"vectors": args.output}
    elif args.task == "score":
        score_rows(spark, spark.read.parquet(args.vectors), args.model, args.output, args.kind, args.mode)
        result = {"predictions": args.output}
    elif args.task in ("boosted", "linear"):
        vectors = spark.read.parquet(args.vectors)
        train, holdout = M.split(vectors, args.seed)
        if args.task == "boosted":
            model = M.train_boosted(train, M.BoostedSettings(seed=args.seed))
        else:
            fit = M.train_linear(train)
            model = fit.model
            write_table(linear_summary(spark, fit), f"{args.output}/training_summary")
            layout = spark.createDataFrame(list(enumerate(slot_names(vectors, "features"))),
                                           "slot int, name string")
            write_table(coefficient_rows(spark, fit, layout), f"{args.output}/coefficients")
        model.save(f"{args.output}/model")
        scored = M.score(model, holdout)
        write_table(scored, f"{args.output}/holdout_predictions")
        write_table(M.rmse(scored), f"{args.output}/holdout_rmse")
        result = {"model": f"{args.output}/model"}
    else:
        vectors = spark.read.parquet(args.vectors)
        model = M.load_boosted(args.model)
        flat, vec = run_selected_features(spark, vectors, model, args.output,
                                          slot_names(vectors, "features"), args.csv, args.mode)
        result = {"flat": flat, "vectors": vec}
    print(json.dumps(result))


if __name__ == "__main__":
    main()

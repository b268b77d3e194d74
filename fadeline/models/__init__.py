"""Cell ageing models fitted on Spark. Cells marked `holdout` are never used to fit a predictor."""

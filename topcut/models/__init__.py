"""Rating, prediction and clustering models trained on tournament results.

All work that scales with the data runs in Spark. Between iterations, a model collects only a
few aggregates, or a summary with a documented size bound, to the driver.
"""

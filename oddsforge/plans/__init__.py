"""The pipeline's models and analyses, as functions from DataFrames to a DataFrame."""

"""Generic DataFrame operators the pipeline's models are composed of."""

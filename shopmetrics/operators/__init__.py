"""DataFrame operators: star-schema builders, distributed tiles, sequences, series."""

"""DataFrame-to-DataFrame operators: grouped statistics, latest rows, codes, features."""

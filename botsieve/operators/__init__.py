"""DataFrame operators: windowed profiles, detection, intervals, labels, sequences, reports."""

"""The jobs: each public function takes (spark, dataset folder) and returns the
report DataFrame.  Shared building blocks live in ``roadpulse.operators``."""

"""DataFrame -> DataFrame steps composed by the jobs in ``tickertone.plans``."""

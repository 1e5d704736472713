import os

# The local linear solves are tiny, so extra BLAS threads would only compete with Spark for cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

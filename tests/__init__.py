import os

# Multithreaded OpenBLAS can deadlock after a fork, and this process forks to start Spark. Spark's own Python
# workers also run it single-threaded.
os.environ["OPENBLAS_NUM_THREADS"] = "1"

"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates the query plan and limits recomputation after an
executor failure to one step. Loops run until convergence rather than to a fixed depth.
"""

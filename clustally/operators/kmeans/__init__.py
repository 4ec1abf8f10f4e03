"""K-means: model fitting, cluster assignment, and choosing the number of clusters.

MLlib's k-means does not accept initial centres, gives results that depend on partitioning, and fits
one model at a time. Here any number of models share each pass over the points, so a sweep over k
needs about as many scans as its slowest fit.
"""

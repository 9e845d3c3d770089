"""Home segmentation: feature scaling, k-means clustering, silhouette scores and segment naming."""

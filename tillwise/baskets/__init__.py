"""Market basket analysis: product affinity, bundles, the co-purchase graph and recommendations."""

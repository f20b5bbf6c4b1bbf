"""Co-inventor network analysis: pairs, connected components, communities and centrality."""

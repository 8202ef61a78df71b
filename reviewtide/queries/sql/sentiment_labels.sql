SELECT review_id, pos_terms, neg_terms, label AS sentiment
FROM ${scored_reviews}

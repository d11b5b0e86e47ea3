SELECT section_id, student_name, own.tab, own.score, count(peer.score) AS n_peers,
    avg(peer.score) AS peer_mean, if(own.score < peer_mean, 'low', 'high') AS outlier_kind
FROM counted_scores AS own JOIN counted_scores AS peer USING (section_id, student_name, term)
WHERE own.tab <> peer.tab
GROUP BY section_id, student_name, own.tab, own.score
HAVING n_peers >= 3 AND round(abs(own.score - peer_mean), 9) > 0.3

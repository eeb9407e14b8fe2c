SELECT request_id, total,
    CAST(to_json([
        {title: 'gender', options: [{name: 'male', value: male}, {name: 'female', value: female}]},
        {title: 'age', options: [
            {name: 'under_20', value: under_20},
            {name: 'over_30', value: over_30},
            {name: 'from_20_to_30', value: from_20_to_30}
        ]}
    ]) AS VARCHAR) AS stat
FROM sale_search_batch_stats

from floeflow.cli import main

main()
